"""Simple, unoptimized reference implementations used to verify the operators."""

import re
from collections.abc import Callable, Hashable, Iterable, Sequence

from xxhash import xxh64_intdigest


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_hash(text: str) -> int:
    return xxh64_intdigest(text.encode(), 42)


def bitwise_majority(hashes: Iterable[int]) -> int:
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def groups(edges: Iterable[tuple[Hashable, Hashable]]) -> dict[Hashable, set]:
    """Map each node in ``edges`` to its connected component."""
    components: dict[Hashable, set] = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def find_spans(
    text: str | None, rules: Sequence[tuple[str, str, Callable]]
) -> list[tuple]:
    """Return (kind, start, end) for each valid regex match, sorted by start, then rule order."""
    spans = [
        (kind, *match.span())
        for kind, regex, is_valid in rules
        for match in re.finditer(regex, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
