"""Runnable reports and jobs over an ERP table folder.

Every function here takes ``(spark, root)`` (plus keyword parameters), reads
the tables it needs from ``root`` and returns a DataFrame.  Functions named
``run_*`` also write their results; they take a ``target`` folder or derive
one under the session's checkpoint directory.
"""

import datetime as dt
import os

RUN_DATE_VARIABLE = "THREADLINE_RUN_DATE"


def run_date() -> dt.date:
    """The date of jobs called without one: today.

    To replay a past day, set the environment variable ``THREADLINE_RUN_DATE``
    (``YYYY-MM-DD``) where the job is started, or pass ``as_of``.
    """
    day = os.environ.get(RUN_DATE_VARIABLE)
    return dt.date.fromisoformat(day) if day else dt.date.today()
