"""Generators for synthetic JSON arrays that are hard to split, and for deliberately corrupted variants."""

import json
import random

_STRINGS = [
    "",
    ",",
    "],[",
    '"',
    "\\",
    '\\"',
    '",{"',
    "1,2",
    "é漢😀",
    "a, b: {c}",
    "\n",
    "\\\\,",
]


def random_value(rng: random.Random, max_depth: int):
    """Return a random JSON value nested at most ``max_depth`` levels deep."""
    kind = rng.randrange(5 if max_depth else 2)
    if kind < 2:
        return rng.choice(_STRINGS if kind else [0, -1.5e-7, 12, True, False, None])
    values = [random_value(rng, max_depth - 1) for _ in range(rng.randrange(4))]
    return (
        values
        if kind == 2
        else dict(zip(rng.sample(_STRINGS, 3), values, strict=False))
    )


def random_array(rng: random.Random, length: int) -> str:
    """Return a random serialized JSON array, either single-line or pretty-printed."""
    values = [random_value(rng, 7) for _ in range(length)]
    return json.dumps(
        values, indent=rng.choice([None, 0, 2]), ensure_ascii=rng.random() < 0.5
    )


def mutate_text(rng: random.Random, text: str) -> str:
    """Insert, delete or replace one character, which usually makes the JSON invalid."""
    position = rng.choice(
        [
            n
            for n, char in enumerate(text + ",")
            if char in '[]{},:"' or rng.random() < 0.1
        ]
    )
    return (
        text[:position]
        + rng.choice(["", *'[]{},:"\\1 '])
        + text[position + rng.randrange(2) :]
    )


def parsed(text: str) -> list | None:
    """Parse ``text`` with Python's JSON parser, returning None unless it is a single valid array."""
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def nest_value(depth: int, inner_json: str) -> str:
    """Wrap ``inner_json`` in ``depth`` alternating objects and arrays, with a sibling value at each level."""
    return '{"a":"]","b":[1,' * (depth // 2) + inner_json + "]}" * (depth // 2)
