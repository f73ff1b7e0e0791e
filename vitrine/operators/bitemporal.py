"""Type-2 history with a second time: not only when a version was valid, but when that was known.

A version ends where the next one starts, as far as known. When a batch is loaded late, a
version that was thought to last until a later start turns out to have ended earlier. Both
stay on record, each with the time from which and until which it was what the history said.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import batch_of, ntz
from vitrine.operators.history import neighbor
from vitrine.operators.keyed import snapshot
from vitrine.specs import OPEN_END_TEXT


def versions_as_known(states: DataFrame, key: str) -> DataFrame:
    """The states' columns with record_end, known_from and known_until.

    ``states`` holds ``key``, ``record_start``, any other columns, and ``known``: the run that
    loaded the state, never before the midnight after ``record_start``. There is one state
    for each key and start. Most states are known at that midnight; only those that came
    later are looked at closely, with the states that overtook them.
    """
    never = ntz(OPEN_END_TEXT)
    columns = [c for c in states.columns if c != "known"]
    # ``next`` might end the version; what it says holds until ``until``, when an earlier start became known.
    todo = neighbor(snapshot(states), [key], "record_start", ["known"], "next", out="next").withColumn("until", never)
    overtaking = states.select(F.col(key).alias("_key"), F.struct("record_start", "known").alias("_later"))
    found = None
    while True:
        todo = snapshot(todo)
        known_from = F.greatest("known", F.col("next.known"))  # a version without a next one is open from the start
        ends = todo.select(*columns, F.coalesce("next.record_start", never).alias("record_end"), known_from.alias("known_from"),
                           F.col("until").alias("known_until")).where("known_from < known_until")
        found = ends if found is None else found.union(ends)
        # Before the next start was known, the version seemed to last until a later one.
        unknown = todo.where("next.known > known").withColumn("until", F.least("until", F.col("next.known")))
        late = unknown.where(F.col("next.known") > batch_of("next.record_start"))
        punctual = unknown.where(F.col("next.known") <= batch_of("next.record_start"))
        open_ended = punctual.select(*columns, never.alias("record_end"), F.col("known").alias("known_from"), F.col("until").alias("known_until"))
        found = found.union(open_ended.where("known_from < known_until"))
        if late.isEmpty():
            return found
        earlier_known = (F.col("_key") == F.col(key)) & (F.col("_later.record_start") > F.col("next.record_start")) & \
                        (F.col("_later.record_start") < F.col("next.known")) & (F.col("_later.known") < F.col("next.known"))
        todo = (late.join(overtaking, earlier_known, "left").groupBy(*columns, "known", "until")
                .agg(F.min("_later").alias("next")).select(*todo.columns))
