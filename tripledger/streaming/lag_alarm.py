"""Alarms for consumer groups with sustained high lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.execution import cached
from tripledger.model import OFFSET_SAMPLES, Table
from tripledger.operators import lag
from tripledger.operators.keys import anti_join, lookup, union_all
from tripledger.sources.store import Snapshot, Store
from tripledger.streaming.consumer import Consumer

POLLS = Table(
    "lag_polls",
    key=lag.POLL_KEY,
    columns={
        "consumer_group": "string",
        "observed_at": "timestamp",
        "total_lag": "bigint",
    },
    revisable=True,
)
LAG_ALARMS = Table(
    "lag_alarms",
    key=("consumer_group", "first_poll_at"),
    columns={
        "consumer_group": "string",
        "first_poll_at": "timestamp",
        "last_poll_at": "timestamp",
        "fired_at": "timestamp",
        "polls": "bigint",
        "peak_lag": "bigint",
        "is_critical": "boolean",
        "is_open": "boolean",
    },
)


class LagAlarmConsumer(Consumer):
    """Maintains one alarm per high-lag episode from offset samples that may arrive out of order.

    A late sample can update an earlier poll and so extend, split or remove an episode. However,
    alarms before a healthy poll (one that does not breach the policy) never depend on later polls.
    Each group's alarms are therefore recomputed only from its last healthy poll before the batch,
    which also continues any open episode.
    """

    def __init__(
        self,
        store: Store,
        policy: lag.AlarmPolicy | None = None,
        name: str = "lag-alarms",
    ):
        super().__init__(store, name)
        self.policy = policy or lag.AlarmPolicy()

    def apply(self, batch: DataFrame) -> None:
        snapshot = self.store.latest()
        stored_samples = snapshot.read_for(OFFSET_SAMPLES, batch, lag.POLL_KEY)
        samples = union_all(
            [batch, stored_samples.join(batch, list(lag.POLL_KEY), "left_semi")]
        )
        with cached(
            lag.compute_poll_lag(samples).select(*POLLS.columns)
        ) as updated_polls:
            changes = {
                OFFSET_SAMPLES: anti_join(
                    batch.distinct(), stored_samples, OFFSET_SAMPLES.key
                ),
                POLLS: updated_polls,
                LAG_ALARMS: self._revised_alarms(snapshot, updated_polls),
            }
            snapshot.commit(changes, replace=[LAG_ALARMS])

    def _revised_alarms(
        self, snapshot: Snapshot, updated_polls: DataFrame
    ) -> DataFrame:
        if not snapshot.has(POLLS):
            return lag.detect_lag_alarms(updated_polls, self.policy)
        group_key = ["consumer_group"]
        polls = snapshot.read(POLLS)
        earliest_updates = updated_polls.groupBy(*group_key).agg(
            F.min("observed_at").alias("news_from")
        )
        last_healthy_polls = (
            lookup(
                polls.filter(~self.policy.is_breached()),
                earliest_updates,
                group_key,
                "inner",
            )
            .filter("observed_at < news_from")
            .groupBy(*group_key)
            .agg(F.max("observed_at").alias("settled_until"))
        )
        cutoffs = earliest_updates.join(last_healthy_polls, group_key, "left")
        unaffected_alarms = lookup(
            snapshot.read(LAG_ALARMS), cutoffs, group_key
        ).filter("news_from IS NULL OR last_poll_at < settled_until")
        polls_to_reprocess = lookup(polls, cutoffs, group_key, "inner").filter(
            "(observed_at <= settled_until) IS NOT TRUE"
        )
        recent_polls = union_all(
            [updated_polls, anti_join(polls_to_reprocess, updated_polls, lag.POLL_KEY)]
        )
        return union_all(
            [unaffected_alarms, lag.detect_lag_alarms(recent_polls, self.policy)]
        )
