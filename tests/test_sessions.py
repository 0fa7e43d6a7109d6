"""Trading sessions from a stream against reference SQL, in any order and across restarts."""

import os
import random

import pytest

from tests.compare import assert_same, duck
from tickwise.schemas import QUOTE_BARS
from tickwise.sources.tables import read_table
from tickwise.streaming import sessions
from tickwise.streaming.closing import close_windows, finish


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_replayed_sessions_match_reference_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(sessions.trading_session_stream_job(spark, folder), duck(folder, sessions.TRADING_SESSION_SQL), ["symbol", "session_start"])


def test_shuffled_bars_in_several_runs(spark, sf001, scratch):
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    bars = read_table(spark, sf001, "quote_bars").where("symbol in ('QZX', 'XJV')")
    parts = bars.randomSplit([1.0, 1.0, 1.0], seed=random.Random(4).randrange(99))
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(inbox)
        # Bars come days out of order here, so windows wait that long.
        stream = spark.readStream.schema(QUOTE_BARS).parquet(inbox)
        finish(sessions.session_job(spark, stream, out, delay="60 days", state_partitions=2))
    assert sessions.read_sessions(spark, out).count() == 0
    close_windows(spark, os.path.join(out, "end"))
    finish(sessions.session_job(spark, spark.readStream.schema(QUOTE_BARS).parquet(inbox), out, delay="60 days", state_partitions=2))
    want = duck(sf001, sessions.TRADING_SESSION_SQL)
    want.rows = [r for r in want.rows if r[0] in ("QZX", "XJV")]
    assert_same(sessions.read_sessions(spark, out), want, ["symbol", "session_start"])


def test_a_session_is_emitted_when_its_quiet_spell_has_passed():
    rule, minute = sessions.session_rule("30 minutes"), 60_000_000

    def bar(at):
        return {"at": at * minute, "volume": None, "profit": 5}

    step = rule(("A",), None, iter([bar(0), bar(50)]), 0)
    assert [s[:3] for s in step.state[0]] == [(0, 0, 1), (50 * minute, 50 * minute, 1)] and step.wake == 30 * 60_000
    joined = rule(("A",), step.state, iter([bar(25)]), 0)  # joins both
    assert joined.state == ([(0, 50 * minute, 3, None, 15)],)
    over = rule(("A",), joined.state, iter([]), 80 * 60_000)
    assert over.state is None and over.wake is None and [(r.bars, r.profit) for r in over.emitted] == [(3, 15)]
