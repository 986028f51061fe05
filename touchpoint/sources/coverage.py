"""Track per-input watermarks that record how much raw data a stored table reflects.

An existing table may be incomplete: it could hold just one day of one game. So a load that leaves
no gaps records a watermark for each raw input, before which all arrivals are in the table. This
relies on arrival timestamps: if a report is redelivered under an old date, rerun that date.
"""

import json
from collections.abc import Mapping
from datetime import datetime

from touchpoint.sources.folder import Folder

Coverage = Mapping[str, datetime]


def read_coverage(store: Folder, table: str) -> Coverage | None:
    """Return a table's watermarks, or None if never fully loaded. Empty inputs are omitted."""
    coverage_dir = store / "coverage" / table
    if (latest_file := coverage_dir.last_match("*.json")) is None:
        return None
    watermarks = json.loads(coverage_dir.read_text(latest_file))
    return {
        name: datetime.fromisoformat(watermark)
        for name, watermark in watermarks.items()
    }


def record_coverage(store: Folder, table: str, coverage: Coverage) -> None:
    coverage_dir = store / "coverage" / table
    version = int((coverage_dir.last_match("*.json") or "0").removesuffix(".json")) + 1
    watermarks = {name: watermark.isoformat() for name, watermark in coverage.items()}
    coverage_dir.create_text(f"{version:08d}.json", json.dumps(watermarks))
