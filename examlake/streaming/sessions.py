"""Sessions opened from a stream of start requests.

Requests are checked against the tables with a stream-static join.  The state keeps
the times of the eligible requests, so a session is recomputed exactly whatever order
they arrive in: the earliest request opens a session of the test's length, every later
request up to expiry is a restart, and requests after expiry are refused.

Candidates are spread over ``SHARES`` groups for ``applyInPandasWithState``.  A call into
Python costs far more than one candidate's few requests, so each call takes all candidates
of a group at once.

Once the event time has passed the sitting's end by ``lateness``, no request can
count any more: the state goes, and requests that still arrive are dropped as late,
so they open no second session.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from examlake.functions.text import strip_space
from examlake.operators.scoring import CANDIDATE
from examlake.operators.sessions import check_eligibility
from examlake.sources.tables import empty_table

SHARES = 1024            # a running stream keeps its number
SESSION_SCHEMA = ("sitting_id LONG, email STRING, start LONG, expire LONG, time_taken LONG, restart INT, "
                  "refused INT")
REQUEST = ["attempt_id", "sitting_id", "email", "clock", "duration", "end_time"]
STATE_SCHEMA = ", ".join(f"{column} ARRAY<{'STRING' if column == 'email' else 'LONG'}>" for column in REQUEST)


def _sessions_of(requests: pd.DataFrame) -> pd.DataFrame:
    """One session for each candidate with requests."""
    expire = requests.groupby(CANDIDATE)["clock"].transform("min") + requests["duration"]
    within = requests["clock"] <= expire
    found = requests.assign(expire=expire, within=within, refused=~within).groupby(CANDIDATE, as_index=False).agg(
        start=("clock", "min"), expire=("expire", "first"), time_taken=("duration", "first"),
        restart=("within", "sum"), refused=("refused", "sum"))
    return found.assign(restart=found["restart"] - 1)


def _keep(requests: pd.DataFrame, state: GroupState) -> None:
    """Remember the requests of sittings that may still get some, until the first of these ends."""
    over = (requests["end_time"] + 1) * 1000
    open_ones = over > state.getCurrentWatermarkMs()
    if open_ones.any():
        state.update(tuple(requests.loc[open_ones, column].tolist() for column in REQUEST))
        state.setTimeoutTimestamp(int(over[open_ones].min()))
    elif state.exists:
        state.remove()


def _update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = pd.DataFrame(dict(zip(REQUEST, state.get)) if state.exists else {column: [] for column in REQUEST})
    if state.hasTimedOut:
        _keep(known, state)
        return
    arrived = pd.concat([batch[REQUEST] for batch in batches])
    requests = pd.concat([known, arrived], ignore_index=True) if len(known) else arrived.reset_index(drop=True)
    by = requests.groupby(CANDIDATE)
    requests = (requests.assign(duration=by["duration"].transform("first"), end_time=by["end_time"].transform("last"))
                .drop_duplicates([*CANDIDATE, "attempt_id"], keep="last"))      # redelivered ones count once
    _keep(requests, state)
    yield _sessions_of(requests.merge(arrived[CANDIDATE].drop_duplicates(), on=CANDIDATE))


def session_updates(attempts: DataFrame, tests: DataFrame, sittings: DataFrame, rosters: DataFrame,
                    test_pools: DataFrame, lateness: str = "7 days") -> DataFrame:
    """The streaming plan: eligible requests (checked against the tables,
    with no stored session) folded into one session row per candidate.
    ``lateness`` is how much later than newer ones a request may arrive."""
    spark = attempts.sparkSession
    attempts = (attempts.withColumn("email", F.lower(strip_space(F.col("email"))))
                .withWatermark("requested_at", lateness))
    checked = check_eligibility(attempts, tests, sittings, rosters, test_pools,
                                empty_table(spark, "user_sessions"))
    ends = sittings.select(F.col("id").alias("sitting_id"), "end_time")
    eligible = (checked.where("outcome = 'start'").join(ends, "sitting_id")
                .select("attempt_id", "sitting_id", "email", "clock", "duration", "requested_at", "end_time"))
    shared = eligible.withColumn("share", F.pmod(F.xxhash64(*CANDIDATE), F.lit(SHARES)))
    return shared.groupBy("share").applyInPandasWithState(
        _update, outputStructType=SESSION_SCHEMA, stateStructType=STATE_SCHEMA, outputMode="update",
        timeoutConf=GroupStateTimeout.EventTimeTimeout)
