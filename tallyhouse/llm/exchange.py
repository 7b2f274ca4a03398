"""Multi-stage shuffle for routing blocks of packed rows to a large number of buckets.

Writing one block per bucket for a million buckets would make blocks too small to benefit from packing, so each sender
targets at most ``FAN_OUT`` bucket ranges. A range has one receiver per bucket; each receiver merges its input and
forwards it to narrower ranges. This keeps block sizes stable and limits each receiver to one bucket's worth of data,
at the cost of one extra shuffle for every ``FAN_OUT``-fold increase in data size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

FAN_OUT = 256
MAX_TASKS = 2**16


@dataclass(frozen=True)
class ShuffleStage:
    """One stage of a shuffle into ``buckets`` buckets, partitioning rows into ranges of ``width`` buckets."""

    buckets: int
    width: int

    def receiver(self, range_index: int, sender: int) -> int:
        """Return the receiver for a sender and range. Independent of row order, which can change on task retry."""
        first_bucket = range_index * self.width
        return first_bucket + sender % min(self.width, self.buckets - first_bucket)


def plan_shuffle_stages(num_buckets: int) -> list[ShuffleStage]:
    """Return the shuffle stages, from the widest ranges down to single buckets."""
    stages = [
        ShuffleStage(num_buckets, 2 ** ((num_buckets - 1) // FAN_OUT).bit_length())
    ]
    while stages[-1].width > 1:
        stages.append(ShuffleStage(num_buckets, max(1, stages[-1].width // FAN_OUT)))
    return stages


def repartition_evenly(rows: DataFrame, column: str, num_ids: int) -> DataFrame:
    """Repartition by an id below ``num_ids``, spreading ids evenly over tasks, which hash partitioning would not."""
    return rows.repartitionById(min(num_ids, MAX_TASKS), column)
