"""Code that runs inside Python tasks is sent with the task.

Executors may not have this package installed; registering a module for
pickling by value ships its functions with each task instead of importing
them by name on the executor.
"""

from __future__ import annotations

import sys
from types import ModuleType

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def kept_by_worker() -> dict:
    """What tasks leave to later tasks of the same Python worker, by name.

    A module that is sent with a task is made anew there, global variables included.
    """
    return vars(sys.modules.setdefault("_eventide_kept", ModuleType("_eventide_kept")))


ship_with_tasks(__name__)
