"""How far a job with a capped read rate falls behind the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickband.config import DEFAULTS
from tickband.operators.ordered import saved, scan


class Backlog:
    """Records left waiting after the intervals so far, each of which reads at most ``cap`` records."""

    def __init__(self) -> None:
        self.first = self.last = None
        self.cap = self.waiting = 0
        self.change = 0  # of the backlog, if it never ran dry

    def add(self, interval: int, records: int, cap: int, *_: object) -> None:
        if self.first is None:
            self.first, self.last, self.cap = interval, interval - 1, cap
        steps = interval - self.last
        self.waiting = max(0, max(0, self.waiting - cap * (steps - 1)) + records - cap)
        self.change += records - cap * steps
        self.last = interval

    def append(self, later: Backlog) -> None:
        begun = max(0, self.waiting - self.cap * (later.first - self.last - 1))
        self.waiting = max(begun + later.change, later.waiting)
        self.last = later.last


def _report(backlog: Backlog, row: tuple[int, int, int, int]) -> tuple:
    """Intervals since the row before that left records waiting, and what waits after this row's."""
    interval, _, cap, percent = row
    late = 0 if backlog.first is None else min(interval - backlog.last, -(-backlog.waiting // cap))
    backlog.add(*row)
    return percent, cap, interval, late, backlog.waiting


def rate_cap_sweep(records: DataFrame, percents: tuple[int, ...] = (100, 125, 150, 200, 300, 500),
                   trigger_seconds: int = DEFAULTS.trigger_seconds) -> DataFrame:
    """For several caps on records per micro-batch, how far the job would fall behind.

    ``records`` are distinct, with their ``batch_id``, the interval they arrive in. At the end of each interval, from the first with a record
    to the last, the job reads the oldest waiting records, but no more than the cap, which is a ``percent`` of the mean number
    that arrive. Returns ``percent, cap, max_backlog, late_intervals, max_delay_seconds``; ``late_intervals`` are those up to the last
    arrival that leave records waiting. Without records there are no rows.

    Only intervals with records are looked at: in between, the backlog shrinks by the cap each time. So it is greatest after one
    of them, and the record that waits longest is then the last in line.
    """
    counts = saved(records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records")))
    whole = counts.agg(F.struct(F.sum("records").alias("all"), (F.max("batch_id") - F.min("batch_id") + 1).alias("intervals"))).scalar()
    swept = counts.withColumn("whole", whole).withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    cap = F.expr("(percent * whole.all + 100 * whole.intervals - 1) div (100 * whole.intervals)")
    steps = scan(swept.withColumn("cap", cap), "percent", ["batch_id"], Backlog, ["batch_id", "records", "cap", "percent"], _report,
                 "percent int, cap long, batch_id long, late long, waiting long")
    found = steps.groupBy("percent", "cap").agg(
        F.max("waiting").alias("max_backlog"), F.sum("late").alias("late"), F.max_by("waiting", "batch_id").alias("left")
    )
    return found.select(
        "percent", "cap", "max_backlog", (F.col("late") + (F.col("left") > 0).cast("long")).alias("late_intervals"),
        F.expr(f"{trigger_seconds} * ((max_backlog + cap - 1) div cap)").cast("long").alias("max_delay_seconds"),
    )
