"""Event patterns of any number of stages with free conditions, several in one pass.

A stage takes the key's very next event or the first later one that fits, and its
condition sees the attempt's earlier events. Such conditions can only be tried event by
event, so each task runs through its events in order and holds the open attempts. Where
every pattern has a time bound, a key's time is cut into parts that tasks handle
separately: a part starts the attempts of its own events and also sees those of the next
part, in which all its attempts end. A pattern without a bound keeps a key in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.patterns import EventOrder
from eventide.shipping import ship_with_tasks

NEXT, LATER = "next", "later"


class Unknown:
    """A null in a condition: no comparison with it holds, and what is computed from it is unknown too."""

    def _no(self, *_) -> bool:
        return False

    def _unknown(self, *_) -> Unknown:
        return self

    __eq__ = __ne__ = __lt__ = __le__ = __gt__ = __ge__ = __bool__ = __contains__ = _no
    __add__ = __radd__ = __sub__ = __rsub__ = __mul__ = __rmul__ = __truediv__ = __rtruediv__ = __neg__ = __abs__ = _unknown
    __hash__ = None


@dataclass(frozen=True)
class Stage:
    """``condition(event, earlier)`` decides on an event, given as a dict, and the attempt's
    earlier events. As in SQL, a comparison with a null doesn't hold, ``!=`` included; don't
    turn one round with ``not``."""

    condition: Callable[[dict, list[dict]], bool]
    take: str = LATER


@dataclass(frozen=True)
class StagedPattern:
    """A named chain of stages; the last event comes less than ``bound`` after the first."""

    name: str
    stages: Sequence[Stage]
    bound: int | None = None


class _Attempts:
    """Open attempts of one key, in the order in which they started."""

    def __init__(self, patterns: Sequence[StagedPattern], time_col: str) -> None:
        self.patterns, self.time_col = patterns, time_col
        self.open: list[tuple[StagedPattern, list[dict]]] = []

    def take(self, event: dict, starts: bool) -> list[tuple[str, list[dict]]]:
        """Show an event to every attempt, start new ones and return the matches it completes."""
        still, done = [], []
        tried = self.open + [(p, []) for p in self.patterns if starts]
        for pattern, earlier in tried:
            if earlier and pattern.bound is not None and event[self.time_col] >= earlier[0][self.time_col] + pattern.bound:
                continue
            stage = pattern.stages[len(earlier)]
            if stage.condition(event, earlier):
                events = [*earlier, event]
                if len(events) == len(pattern.stages):
                    done.append((pattern.name, events))
                else:
                    still.append((pattern, events))
            elif earlier and stage.take == LATER:
                still.append((pattern, earlier))
        self.open = still
        return done


def match_staged(
    events: DataFrame, spec: EventOrder, patterns: Sequence[StagedPattern], key_ddl: str, starts: Column | None = None
) -> DataFrame:
    """One row per match and stage: ``pattern, start_event_id, stage``, the keys and ``event_id``.

    Every event that fits a pattern's first stage starts an attempt of its own; matches may
    share events, and a failed attempt is not tried again from another event. Rows that are
    equal on ``spec.dedup_cols`` are one event. ``key_ddl`` declares the key columns.
    Where ``starts`` is given, only events for which it holds start attempts.
    """
    keys, fields = list(spec.keys), list(dict.fromkeys([*spec.order_cols, *spec.carried()]))
    rows = events.dropDuplicates(list(spec.dedup_cols)) if spec.dedup_cols else events
    bounds = [p.bound for p in patterns]
    own = F.lit(True) if starts is None else F.coalesce(starts, F.lit(False))
    if patterns and None not in bounds:
        part = F.floor(F.col(spec.time_col) / F.lit(max(spec.bucket_width, *bounds)))
        places = F.array(F.struct(part.alias("part"), own.alias("own")), F.struct((part - 1).alias("part"), F.lit(False).alias("own")))
    else:
        places = F.array(F.struct(F.lit(0).cast("bigint").alias("part"), own.alias("own")))
    placed = rows.select(*keys, F.inline(places), *[c for c in fields if c not in keys])
    group = [*keys, "part"]
    ordered = placed.repartition(*group).sortWithinPartitions(*group, *spec.order_cols)
    patterns, time_col, id_col = list(patterns), spec.time_col, spec.id_col

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, attempts, unknown = None, None, Unknown()
        for batch in batches:
            columns = {
                name: [unknown if v is None else v for v in column.to_pylist()] if column.null_count and name not in group else column.to_pylist()
                for name, column in zip(batch.schema.names, batch.columns)
            }
            found = []
            for row in zip(*columns.values()):
                event = dict(zip(columns, row))
                key = tuple(event[c] for c in group)
                if key != current:
                    current, attempts = key, _Attempts(patterns, time_col)
                for name, matched in attempts.take(event, event["own"]):
                    found += [(name, matched[0][id_col], k, *key[:-1], e[id_col]) for k, e in enumerate(matched, 1)]
            kinds = [pa.string(), pa.int64(), pa.int32(), *[batch.schema.field(c).type for c in keys], pa.int64()]
            names = ["pattern", "start_event_id", "stage", *keys, "event_id"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * len(kinds), kinds)], names)

    return ordered.mapInArrow(match, f"pattern string, start_event_id bigint, stage int, {key_ddl}, event_id bigint")


ship_with_tasks(__name__)
