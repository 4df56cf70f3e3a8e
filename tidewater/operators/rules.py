"""Matching texts against a table of regular expressions through an index of what each one requires.

Every match of most expressions has to hold one of a few short letter sequences: ``err(or)?`` needs
``err``, ``[xy][0-9]`` one of twenty pairs. A text is scanned once for the sequences of all rules, and only
the rules whose sequences it holds are tried on it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice, product
from math import prod
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

LONGEST = 3
MOST_SEQUENCES = 512
RULES_PER_PASS = 20_000
PART_BYTES = 1 << 20

Characters = frozenset


def required_sequences(pattern: str) -> list[bytes] | None:
    """ASCII sequences of which every match holds at least one, or None if nothing short is required."""
    parsed = _parser.parse(pattern)
    return None if parsed.state.flags & re.IGNORECASE else _rarest(parsed)


def _rarest(items: Sequence) -> list[bytes] | None:
    found, run = [], []
    for step in [*_steps(items), None]:
        if isinstance(step, Characters):
            run.append(step)
            continue
        for size in range(1, min(LONGEST, len(run)) + 1):
            windows = (run[i:i + size] for i in range(len(run) - size + 1))
            found += [[bytes(p) for p in product(*w)] for w in windows if prod(map(len, w)) <= MOST_SEQUENCES]
        run = []
        if step:
            found.append(step)
    return min(found, key=lambda sequences: sum(64.0 ** -len(s) for s in sequences), default=None)


def _steps(items: Sequence) -> Iterator[Characters | list[bytes] | None]:
    """What a match holds in a row: characters of one place, sequences of which one occurs, or None for anything."""
    for operation, value in items:
        kind = str(operation)
        if kind == "LITERAL":
            yield Characters([value]) if value < 128 else None
        elif kind == "IN":
            yield _characters(value)
        elif kind == "SUBPATTERN" and not value[1] and not value[2]:
            yield from _steps(value[3])
        elif kind == "ATOMIC_GROUP":
            yield from _steps(value)
        elif kind.endswith("_REPEAT"):
            least, most, repeated = value
            for _ in range(min(least, LONGEST)):
                yield from _steps(repeated)
            if most != least or least > LONGEST:
                yield None
        elif kind == "BRANCH":
            branches = [_rarest(branch) for branch in value[1]]
            yield None if None in branches else sum(branches, [])
        elif kind not in ("AT", "ASSERT", "ASSERT_NOT"):
            yield None


def _characters(members: Sequence) -> Characters | None:
    ranges = [(v, v) if str(k) == "LITERAL" else v if str(k) == "RANGE" else (0, 1 << 20) for k, v in members]
    if max(high for _, high in ranges) > 127:
        return None
    return Characters(c for low, high in ranges for c in range(low, high + 1))


class RuleIndex:
    """Finds the rules that may match a text. Rules without required sequences always may."""

    def __init__(self, patterns: Sequence[str]) -> None:
        required = [required_sequences(p) for p in patterns]
        self._always = {i for i, sequences in enumerate(required) if sequences is None}
        self._rules: dict[bytes, list[int]] = {}
        for i, sequences in enumerate(required):
            for sequence in set(sequences or ()):
                self._rules.setdefault(sequence, []).append(i)
        self._known: dict[int, np.ndarray] = {}
        for size in {len(s) for s in self._rules}:
            self._known[size] = np.zeros(256 ** size, dtype=bool)
            self._known[size][[int.from_bytes(s, "big") for s in self._rules if len(s) == size]] = True

    def candidates(self, text: bytes) -> set[int]:
        found = set(self._always)
        for start in range(0, len(text), PART_BYTES):
            part = np.frombuffer(text[start:start + PART_BYTES + LONGEST - 1], dtype=np.uint8).astype(np.int32)
            for size, known in self._known.items():
                codes = part[:max(len(part) - size + 1, 0)]
                for k in range(1, size):
                    codes = codes * 256 + part[k:len(part) - size + 1 + k]
                for code in np.unique(codes[known[codes]]).tolist():
                    found.update(self._rules[code.to_bytes(size, "big")])
        return found


def join_regex_rules(texts: DataFrame, rules: DataFrame, text_col: str = "text", pattern_col: str = "pattern",
                     keep: Sequence[str] | None = None, name: str = "matched") -> DataFrame:
    """One row per text and rule that fits somewhere in it, with the fitting string that starts first.

    Returns the columns ``keep`` of the texts (all by default), those of the rules, and ``name``.
    Patterns are in Python's syntax and an invalid one raises an error here. Null texts and null patterns
    match nothing. Texts are neither shuffled nor multiplied; ``RULES_PER_PASS`` rules go to the tasks at a
    time, and a larger table is applied in several passes.
    """
    keep = list(texts.columns if keep is None else keep)
    schema = T.StructType([*texts.select(*keep).schema, *rules.schema, T.StructField(name, T.StringType())])
    remaining = rules.where(rules[pattern_col].isNotNull()).toLocalIterator()
    passes = []
    while (block := [tuple(r) for r in islice(remaining, RULES_PER_PASS)]) or not passes:
        passes.append(_matches(texts.select(*dict.fromkeys([*keep, text_col])), block, rules.columns.index(pattern_col), text_col, keep, schema))
    return reduce(DataFrame.union, passes)


def _matches(texts: DataFrame, rules: list[tuple], pattern_at: int, text_col: str, keep: list[str], schema: T.StructType) -> DataFrame:
    for rule in rules:
        re.compile(rule[pattern_at])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, searches = RuleIndex([r[pattern_at] for r in rules]), [re.compile(r[pattern_at]).search for r in rules]
        for batch in batches:
            rows, hits, strings = [], [], []
            for row, value in enumerate(batch.column(text_col)):
                text = value.as_py()
                if text is None:
                    continue
                for rule in sorted(index.candidates(text.encode())):
                    if match := searches[rule](text):
                        rows.append(row)
                        hits.append(rules[rule])
                        strings.append(match[0])
            kept = batch.select(keep).take(pa.array(rows, pa.int64()))
            given = [pa.array([h[i] for h in hits], t) for i, t in enumerate(rule_types)]
            yield pa.RecordBatch.from_arrays([*kept.columns, *given, pa.array(strings, pa.string())], names=schema.names)

    rule_types = [to_arrow_type(f.dataType) for f in schema.fields[len(keep):-1]]
    return texts.mapInArrow(run, schema)
