"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally, plus some that need quoting.
COLLIDING_COLUMN_NAMES = [
    *[
        "row",
        "key",
        "owner",
        "place",
        "content",
        "words",
        "shingle",
        "size",
        "start",
        "end",
        "length",
        "offset",
    ],
    *[
        "bytes",
        "score",
        "kept",
        "count",
        "component_id",
        "computed",
        "docs",
        "unwanted",
        "_lane",
        "odd.`name",
    ],
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "  two  words ",
    "trailing space ",
    "İstanbul K ÄÖÜ äöü ß ſ ΟΔΟΣ",
    "no break\x1cfile\x85next line",
    "nul\x00byte \x00",
    "▁marked ▁ ▁▁spaces▁",
    "<s> special </s> <unk> <|endoftext|> strings",
    "漢字 🙂🙂 é ﬁ１ \U000e0080's \U00011f04's",
    "it's 12,345.6 -- isn't it?!",
    "123 456",
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ke mi so tu ra len dor vi pa no gu"
) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with up to ``n_edits`` words replaced by unique tokens."""
    rng, words = random.Random(seed), text.split()
    for edit_no in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit_no}"
    return " ".join(words)


def assign_doc_ids(texts: list[str | None]) -> Rows:
    """Pair each text with a unique random id, including negative ids and ids beyond 32 bits."""
    return list(
        zip(
            random.Random(0).sample(range(-(2**40), 2**40), len(texts)),
            texts,
            strict=True,
        )
    )


def corpus(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text`` and an extra column for each colliding name."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array([(None, name)[i % 2] for i in range(len(rows))], pa.string())
            for name in COLLIDING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)
