"""Flatten a nested translation bundle into its strings, preserving source order.

Labels are assigned by position, but Spark's JSON functions either need the keys in advance or sort
them. This step therefore runs in Python, once per bundle.
"""

from collections.abc import Iterator
from itertools import count

from formtide.functions.exact_json import parse_json

LEAVES_SCHEMA = "array<struct<label_key string, label_text string, pos int, parent string, shadowed boolean>>"


def string_leaves(bundle: str) -> list[dict] | None:
    """Return a bundle's string leaves, or None if it isn't a JSON object.

    ``pos`` is the index among the string leaves of the same ``parent`` object. A leaf is
    ``shadowed`` if a later leaf on a different path flattens to the same dotted key.
    """
    try:
        root = parse_json(bundle)
    except ValueError:
        return None
    if not isinstance(root, dict):
        return None
    leaves = list(_iter_leaves(root))
    last_leaf_by_key = {leaf["label_key"]: leaf for leaf in leaves}
    return [
        {**leaf, "shadowed": last_leaf_by_key[leaf["label_key"]] is not leaf}
        for leaf in leaves
    ]


def _iter_leaves(root: dict) -> Iterator[dict]:
    """Yield string leaves in source order, using an explicit stack to avoid the recursion limit."""
    stack = [("", iter(root.items()), count())]
    while stack:
        prefix, members, positions = stack[-1]
        name, value = next(members, (None, None))
        if name is None:
            stack.pop()
        elif isinstance(value, dict):
            stack.append((f"{prefix}{name}.", iter(value.items()), count()))
        elif isinstance(value, str):
            yield {
                "label_key": prefix + name,
                "label_text": value,
                "pos": next(positions),
                "parent": prefix[:-1],
            }
