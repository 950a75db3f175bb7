"""Streaming ingest over several arriving export files, with a stop and a restart."""

import datetime as dt
import os
import tempfile

import pytest

from tests.rows import line, lines_df
from tillroll.operators import cleaning
from tillroll.plans import runs
from tillroll.sources.tables import file_state, latest_run, resume_run


def _at(day, hour=2):
    return dt.datetime(2022, 3, day, hour, tzinfo=dt.timezone.utc)


def _nights():
    """Three nights of made-up exports: repeats, re-exports, a late line, bad rows."""
    n1 = [line(tid=1, customer=1, exported=_at(8)), line(tid=1, customer=1, exported=_at(8)),
          line(tid=2, customer=2, exported=_at(8)), line(tid=3, customer=1, promo="?", exported=_at(8))]
    n2 = [line(tid=1, customer=1, exported=_at(9)),  # re-export on a later night
          line(tid=1, customer=1, time="7:05", exported=_at(9)),  # same sale, other time text
          line(tid=4, customer=1, date="3/8/2022", exported=_at(9)),
          line(tid=5, customer=1, date="3/8/2022", price="2,50", exported=_at(9))]
    n3 = [line(tid=6, customer=1, date="2/1/2022", exported=_at(10)),  # late line for an old day
          line(tid=5, customer=1, date="3/8/2022", price="2.50", exported=_at(10)),
          line(tid=7, customer=2, date="3/9/2022", exported=_at(10))]
    return [n1, n2, n3]


def _write(spark, folder, name, rows):
    lines_df(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stopped_job_is_continued(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="tillroll-stopped-")
    lines_df(spark, _nights()[0]).coalesce(1).write.parquet(folder + "/pos_line.parquet")
    finish = runs.finish_run

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(runs, "finish_run", stop)
    with pytest.raises(KeyboardInterrupt):
        runs.stream_sales_ingest(spark, folder)
    monkeypatch.setattr(runs, "finish_run", finish)
    state = file_state(spark, [folder + "/pos_line.parquet"])
    stopped = resume_run(spark, folder, "stream_ingest", state)
    assert runs.stream_sales_ingest(spark, folder).count() == 2
    assert latest_run(spark, folder, "stream_ingest", state) == stopped
    assert resume_run(spark, folder, "stream_ingest", state) != stopped
