import datetime as dt

from threadline.plans import run_date


def test_jobs_without_a_date_run_today(monkeypatch):
    monkeypatch.delenv("THREADLINE_RUN_DATE")
    before = dt.date.today()
    assert before <= run_date() <= dt.date.today()


def test_a_past_day_can_be_replayed(monkeypatch):
    monkeypatch.setenv("THREADLINE_RUN_DATE", "2024-02-29")
    assert run_date() == dt.date(2024, 2, 29)
