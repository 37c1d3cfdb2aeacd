"""Write deduplicated samples to the sample store and quarantine the duplicates."""

from pyspark.sql import DataFrame

from axlewatch.functions.concurrency import run_concurrently
from axlewatch.operators.repeats import DeduplicationResult, deduplicate_samples
from axlewatch.plans.warehouse import Warehouse
from axlewatch.sources.scratch import scratch_scope


@scratch_scope()
def write_deduplicated_samples(
    raw: DataFrame, warehouse: Warehouse
) -> DeduplicationResult:
    """Overwrite the sample store with deduplicated ``raw`` samples and quarantine the duplicates.

    Returns both tables as stored. ``raw`` is read more than once, so it must not be backed by
    the tables being overwritten.
    """
    deduplicated, duplicates = deduplicate_samples(raw)
    store = warehouse.samples()
    _, quarantined = run_concurrently(
        warehouse.spark,
        lambda: store.overwrite(deduplicated),
        lambda: warehouse.repeated_samples().overwrite(duplicates),
    )
    return DeduplicationResult(store.read(), quarantined)
