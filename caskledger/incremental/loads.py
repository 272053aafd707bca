"""Apply incremental loads to stored totals exactly once."""

import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.operators.joins import union_by_name
from caskledger.storage.layer import Draft, Layer

log = logging.getLogger(__name__)

_APPLIED_LOADS_KEY = "applied_loads"


def get_applied_loads(layer: Layer) -> list[str]:
    return layer.snapshot().marks.get(_APPLIED_LOADS_KEY, [])


def apply_load_once(
    layer: Layer, load: str, apply_changes: Callable[[Draft], object]
) -> bool:
    """Publish a load's changes and record its name, skipping loads that were already applied.

    Returns whether the load was new. The name and tables are committed atomically, so a job can be
    interrupted at any point and safely retried with the same loads.
    """
    if load in get_applied_loads(layer):
        log.info("load %s is already in layer %s", load, layer.name)
        return False
    with layer.publish() as draft:
        apply_changes(draft)
        draft.marks.setdefault(_APPLIED_LOADS_KEY, []).append(load)
    return True


def merge_totals(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    max_columns: Collection[str] = (),
    in_ranges: bool = False,
) -> DataFrame:
    """Merge two tables of totals by key, taking the max of ``max_columns`` and summing the rest.

    With ``in_ranges``, rows are range-partitioned by ``keys``, so the result can be written
    partitioned by the first key with few output files and no second shuffle.
    """
    aggregates = [
        (F.max if field.name in max_columns else F.sum)(field.name)
        .cast(field.dataType)
        .alias(field.name)
        for field in existing.schema
        if field.name not in keys
    ]
    combined = union_by_name(existing, incoming)
    if in_ranges:
        combined = combined.repartitionByRange(*keys)
    return combined.groupBy(*keys).agg(*aggregates)
