"""State per key, updated by a rule that the caller writes.

A rule is called with a key's state, its new rows and the watermark, and says what
the state becomes, which rows to emit, and when to look at the key again
if nothing arrives. Spark keeps the states in its state store, so a restart
resumes them; a state that the rule gives up is forgotten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: The only state store that can hold such states.
STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


class Step(NamedTuple):
    """What a rule decides."""

    #: Values of the state's columns, or None to forget the key.
    state: tuple | None
    emitted: Iterable[Row] = ()
    #: Milliseconds since the epoch; the rule is called again, without rows, once the watermark has passed them.
    #: Only a key with a state can be woken.
    wake: int | None = None


#: From the key, its state (None for a new key), new rows and the watermark in milliseconds.
Rule = Callable[[tuple, tuple | None, Iterator[Row], int], Step]


class _Follower(StatefulProcessor):
    """Keeps a key's state together with the time of its timer, if it has one."""

    def __init__(self, rule: Rule, state: T.StructType):
        self.rule, self.schema = rule, T.StructType([*state.fields, T.StructField("_wake", T.LongType())])

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.state = handle, handle.getValueState("state", self.schema)

    def _step(self, key: tuple, rows: Iterator[Row], watermark: int, expired: int | None = None) -> Iterator[Row]:
        known = self.state.get()
        step = self.rule(key, known and known[:-1], rows, watermark)
        timer = known[-1] if known and known[-1] != expired else None
        if timer != step.wake:
            if timer is not None:
                self.handle.deleteTimer(timer)
            if step.wake is not None:
                self.handle.registerTimer(step.wake)
        if step.state is not None:
            self.state.update((*step.state, step.wake))
        elif known:
            self.state.clear()
        return iter(step.emitted)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        return self._step(key, rows, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        return self._step(key, iter(()), timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs())

    def close(self) -> None:
        pass


def follow(stream: DataFrame, keys: Sequence[str], rule: Rule, state: T.StructType, result: T.StructType) -> DataFrame:
    """The rows that ``rule`` emits for a watermarked stream, whose query needs the settings in ``STORE``."""
    return stream.groupBy(*keys).transformWithState(
        statefulProcessor=_Follower(rule, state), outputStructType=result, outputMode="Append", timeMode="EventTime")
