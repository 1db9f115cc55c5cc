"""Helpers for building small synthetic test corpora."""

import random
from itertools import accumulate

from tests.support import table

SCHEMA = "doc_id bigint, text string"

_SYLLABLES = (
    "ba den fi gor hu ja kel lo mi nür pa qué ros su tan vi wo xe yar zo".split()
)
_FUNCTION_WORDS = "a of to in the and is it".split()
# Names that the operators use for output or intermediate columns.
COLLIDING_NAMES = (
    "score keep key turn Spans block postings whole matches fingerprint root sketch length piece offset "
    "sequence_id held_out row toxic target text_key words votes host path verdict digest payload"
).split()


class TextGenerator:
    """Seeded generator of prose with a synthetic vocabulary."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        vocab_rng = random.Random(0)
        self._words = _FUNCTION_WORDS + [
            "".join(vocab_rng.choices(_SYLLABLES, k=2 + n % 3)) for n in range(3000)
        ]
        self._weights = list(
            accumulate(1 / (rank + 1) for rank in range(len(self._words)))
        )

    def words(self, count):
        return self.random.choices(self._words, cum_weights=self._weights, k=count)

    def prose(self, num_words):
        sentences = []
        while num_words > 0:
            length = min(num_words, self.random.randint(4, 16))
            sentences.append(
                " ".join(self.words(length)).capitalize()
                + self.random.choice([". ", ". ", ".\n"])
            )
            num_words -= length
        return "".join(sentences).strip()


def edge_case_documents():
    """Return null, blank, short, Unicode and very long texts, plus duplicate rows and duplicate, null or extreme ids."""
    generator = TextGenerator(99)
    duplicate_text = generator.prose(60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "Word"),
        (9005, "  Two\tWORDS\n"),
        (
            9006,
            "İstanbul ΟΔΟΣ Straße e\u0301 \U0001f600 no\u00a0break 漢字 nul\x00 it's <|endoftext|> x'S.",
        ),
        (9007, generator.prose(40_000)),
        (9008, "z" * 3000),
        (9009, duplicate_text),
        (9009, duplicate_text),
        (9009, generator.prose(50)),
        (None, generator.prose(40)),
        (None, None),
        (-(2**63), generator.prose(30)),
        (2**63 - 1, generator.prose(30)),
    ]


def create_documents_df(spark, records, schema=SCHEMA):
    """Create a multi-partition DataFrame with extra columns that expose column name collisions."""
    extra_columns = [
        name for name in COLLIDING_NAMES if f"{name.lower()} " not in schema
    ]
    full_schema = ", ".join([schema, *(f"`{name}` string" for name in extra_columns)])
    return table(
        spark, [(*record, *extra_columns) for record in records], full_schema
    ).repartition(3)
