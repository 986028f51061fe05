"""Pure-Python reference implementations for testing logic that SQL cannot express."""

import csv
import io
from collections import defaultdict
from collections.abc import Hashable, Iterable

from tests.support import read_source


def compute_hop_distances(
    memberships: Iterable[tuple[Hashable, Hashable]], start: Hashable
) -> dict:
    """Return the BFS hop count from ``start`` to each member reachable through shared links."""
    members_by_link = defaultdict(set)
    links_by_member = defaultdict(set)
    for member, link in memberships:
        members_by_link[link].add(member)
        links_by_member[member].add(link)
    hops, queue = {start: 0}, [start]
    for member in queue:
        for link in links_by_member[member]:
            for neighbour in members_by_link[link] - hops.keys():
                hops[neighbour] = hops[member] + 1
                queue.append(neighbour)
    return hops


def parse_csv_records(body: str) -> list[list[str]]:
    stream = io.StringIO(body.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    return [record for record in csv.reader(stream) if record]


def parse_feed_files(source: str) -> list[dict]:
    """Return the ``feed_files`` rows with their parsed ``header`` (None if empty) and ``records``."""
    files = read_source(source, "feed_files")
    for file in files:
        file["header"], *file["records"] = parse_csv_records(file["body"]) or [None]
    return files


def feed_records(source: str) -> list[tuple]:
    return [
        (
            *(
                file[name]
                for name in ("file_id", "connector", "feed", "drop_date", "header")
            ),
            (record + [""] * len(file["header"]))[: len(file["header"])],
            len(record) != len(file["header"]),
        )
        for file in parse_feed_files(source)
        for record in file["records"]
    ]
