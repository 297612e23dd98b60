"""Bounded retries around a write."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import TypeVar

T = TypeVar("T")


def with_retries(action: Callable[[], T], retries: int, backoff_s: float = 0.5) -> T:
    """Run ``action``; on failure try again up to ``retries`` more times."""
    attempt = 0
    while True:
        try:
            return action()
        except Exception:
            if attempt >= retries:
                raise
            attempt += 1
            time.sleep(backoff_s * attempt)
