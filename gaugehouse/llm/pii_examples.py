"""Synthetic PII examples and hard negatives, for training when no annotated data is available."""

import random
import re
import string
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


class _TemplateFamily(NamedTuple):
    """Value templates, where ``#`` is a digit, ``%`` a hex digit and ``&`` a word.

    ``telling`` templates are labelled as PII unless preceded by a non-PII cue. ``ambiguous``
    templates are labelled as PII only when preceded by one of ``cues``.
    """

    telling: tuple[str, ...]
    ambiguous: tuple[str, ...]
    cues: tuple[str, ...]


_TEMPLATE_FAMILIES = (
    _TemplateFamily(
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
        ),
        ("##########", "### ### ####", "###-####"),
        ("phone", "call", "tel", "mobile", "fax", "reach me"),
    ),
    _TemplateFamily(
        (
            "#### #### #### ####",
            "####-####-####-####",
            "################",
            "#### ###### #####",
        ),
        ("#############", "###############", "###################"),
        ("card", "visa", "mastercard", "account", "pay with"),
    ),
    _TemplateFamily(
        ("###-##-####",), ("#########",), ("ssn", "social security", "passport")
    ),
    _TemplateFamily(
        (
            "DE## #### #### #### #### ##",
            "GB##BANK##############",
            "NL## BANK #### #### ##",
        ),
        (),
        ("iban", "transfer"),
    ),
    _TemplateFamily(
        ("2001:db8:%%%%:%%%%:%%:%%%%:%%%:%%%%",),
        ("%%:%%:%%:%%:%%:%%",),
        ("client", "login"),
    ),
    _TemplateFamily(
        ("& [at] & [dot] com", "&(at)&.org", "&.& [at] &.net"), (), ("mail", "contact")
    ),
    _TemplateFamily(
        (), ("19##-0#-1#", "1#/0#/19##", "2#.0#.200#"), ("born", "birth", "dob")
    ),
    _TemplateFamily(
        ("## & Street", "### & Avenue", "# & & Road"), (), ("lives", "address")
    ),
)
# Numeric formats that are never PII, regardless of context.
_NON_PII_TEMPLATES = (
    "19##-20##",
    "###.######",
    "0.################",
    "# ### ###",
    "## ## ## ##",
    "978-#-###-#####-#",
    "%%%%e################f%%%%",
)

PII_CUES = tuple(cue for family in _TEMPLATE_FAMILIES for cue in family.cues)
NON_PII_CUES = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "version",
    "checksum",
    "timestamp",
    "published",
    "total",
)
_SCHEMA = "doc_id long, text string, spans array<struct<start: long, end: long>>"


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` annotated sentences as input for :func:`gaugehouse.llm.pii.train`."""
    rng = random.Random(seed)
    rows = [{"doc_id": doc_id, **_generate_example(rng)} for doc_id in range(count)]
    return spark.createDataFrame(pa.Table.from_pylist(rows), _SCHEMA)


def _generate_example(rng: random.Random) -> dict:
    family = rng.choice(_TEMPLATE_FAMILIES)
    template = rng.choice(
        (*family.telling, *family.ambiguous, rng.choice(_NON_PII_TEMPLATES))
    )
    cue = rng.choice(rng.choice((family.cues, NON_PII_CUES, ("",), ("",))))
    is_pii = cue not in NON_PII_CUES and (
        template in family.telling or template in family.ambiguous and bool(cue)
    )
    prefix = _fill_template(f"& & {cue}".lower(), rng) + rng.choice(
        (" ", ": ", " is ", " no. ")
    )
    value = _fill_template(template, rng)
    suffix = _fill_template(rng.choice((" & &", ". &", ", & &", "")), rng)
    span = {"start": len(prefix), "end": len(prefix) + len(value)}
    return {"text": prefix + value + suffix, "spans": [span] if is_pii else []}


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[0] == "&":
            return "".join(
                rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))
            ).title()
        return rng.choice(string.digits + "abcdef" * (placeholder[0] == "%"))

    return re.sub("[#%&]", fill_placeholder, template)
