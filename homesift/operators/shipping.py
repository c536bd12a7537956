"""Serialize the library's numerical routines by value, so executors do not need it installed."""

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle

Routine = TypeVar("Routine", bound=Callable)


def runs_in_tasks(routine: Routine) -> Routine:
    """Register a function's module for pickling by value, so the function and the helpers it uses
    from that module are shipped with each task."""
    cloudpickle.register_pickle_by_value(sys.modules[routine.__module__])
    return routine
