"""Run a plan's jobs concurrently, starting each as soon as its dependencies complete."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    name: str
    run: Callable[[], object]
    after: Sequence[str] = ()


class RunFailedError(RuntimeError):
    """Raised when steps fail. Their downstream steps were skipped; all others completed."""

    def __init__(self, failed: dict[str, BaseException], skipped: list[str]) -> None:
        causes = (
            f"{name} ({str(error).partition(chr(10))[0]})"
            for name, error in failed.items()
        )
        super().__init__(
            f"failed: {', '.join(causes)}; skipped: {', '.join(skipped) or 'none'}"
        )
        self.failed = failed
        self.skipped = skipped


def run_steps(spark: SparkSession, steps: Sequence[Step]) -> None:
    """Run ``steps`` concurrently. Each step must be listed after its dependencies."""
    futures: dict[str, Future[bool]] = {}

    def run_step(step: Step, upstream: list[Future[bool]]) -> bool:
        if not all(
            future.exception() is None and future.result() for future in upstream
        ):
            return False
        log.info("starting %s", step.name)
        step.run()
        log.info("finished %s", step.name)
        return True

    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        for step in steps:
            upstream = [futures[name] for name in step.after]
            futures[step.name] = pool.submit(
                _inherit_job_context(spark, run_step), step, upstream
            )

    failed = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failed:
        skipped = [
            name
            for name in futures
            if name not in failed and not futures[name].result()
        ]
        raise RunFailedError(failed, skipped) from next(iter(failed.values()))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(_inherit_job_context(spark, job)) for job in jobs]
    return [future.result() for future in futures]


def _inherit_job_context(spark: SparkSession, job: Callable) -> Callable:
    """Propagate the caller's job group and tags to a thread so its Spark jobs can be cancelled."""
    return inheritable_thread_target(spark)(job)
