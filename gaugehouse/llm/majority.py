"""Bitwise majority (SimHash) of an array of 64-bit hashes, using codegen-friendly expressions.

Counting the 64 bit positions separately would need an interpreted loop per position. Instead, a
carry-save adder tree counts them all in parallel, using about five bitwise operations per hash.
"""

from pyspark.sql import DataFrame

# SQL expressions still to be summed. Terms at index k have weight 2**k.
_Addends = list[list[str]]


def with_majority_bits(
    df: DataFrame, hashes_col: str, max_hashes: int, output_col: str
) -> DataFrame:
    """Replace an array column of up to ``max_hashes`` hashes with their strict bitwise majority."""
    other_cols = [f"`{column}`" for column in df.columns if column != hashes_col]
    # Pad with alternating all-zero and all-one values so that the majority is unchanged.
    addends = [
        [f"coalesce(get({hashes_col}, {i}), {-(i % 2)}L)" for i in range(max_hashes)]
    ]
    while any(len(terms) > 1 for terms in addends):
        addends = _apply_adder_layer(_apply_adder_layer(addends))[
            : max_hashes.bit_length()
        ]
        aliases = [
            [f"_sum_{k}_{n}" for n in range(len(terms))]
            for k, terms in enumerate(addends)
        ]
        aliased_terms = zip(sum(addends, []), sum(aliases, []), strict=True)
        df = df.selectExpr(
            *other_cols, *[f"{term} AS {alias}" for term, alias in aliased_terms]
        )
        addends = aliases

    threshold = max_hashes // 2 + 1
    majority_expr = "-1L"
    for position, (count_bit,) in enumerate(addends):
        majority_expr = (
            f"({count_bit} {'&' if threshold >> position & 1 else '|'} {majority_expr})"
        )
    return df.selectExpr(*other_cols, f"{majority_expr} AS {output_col}")


def _apply_adder_layer(addends: _Addends) -> _Addends:
    """Reduce each group of three terms, or the final two, to a sum and a carry."""
    result: _Addends = [[] for _ in range(len(addends) + 1)]
    for position, terms in enumerate(addends):
        lower_bits_reduced = all(
            len(lower_terms) == 1 for lower_terms in addends[:position]
        )
        if len(terms) == 2 and lower_bits_reduced:
            terms = [*terms, "0L"]
        grouped_count = len(terms) - len(terms) % 3
        for a, b, c in (terms[i : i + 3] for i in range(0, grouped_count, 3)):
            result[position].append(f"({a} ^ {b} ^ {c})")
            result[position + 1].append(f"({a} & {b} | ({a} | {b}) & {c})")
        result[position] += terms[grouped_count:]
    return [terms for terms in result if terms]
