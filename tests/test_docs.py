"""Every job and module says what it does."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import mdsync
from mdsync import jobs


def test_every_job_has_a_docstring():
    public = [f for name, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not name.startswith("_")]
    assert len(public) >= 66
    assert [f.__name__ for f in public if not (f.__doc__ or "").strip()] == []


def test_every_module_has_a_docstring():
    missing = []
    for info in pkgutil.walk_packages(mdsync.__path__, "mdsync."):
        module = importlib.import_module(info.name)
        if not (module.__doc__ or "").strip():
            missing.append(info.name)
    assert missing == []
