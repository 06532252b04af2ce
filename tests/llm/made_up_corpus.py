"""Synthetic texts, languages and shared helpers for the corpus tests."""

import random
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES_BY_LANGUAGE = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu".split(),
    "bb": "sch ber gen ung lich keit ver ö ach heit ent zu".split(),
    "cc": "ло ва ни ко ра ст ен пр то ше ду жи".split(),
}

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "id value number digest copies key row size score label draw count n_links component_id "
    "n_shingles shard epoch block kept place ids page content cell found clique class odd.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "123 !!",
    "\n\n",
    "é́ 中文 \U0001f600 a\x00b",
]


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate a text of `n_words` random words, each with one to four syllables."""
    syllables = SYLLABLES_BY_LANGUAGE[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with up to `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition `(doc_id, text, ...)` DataFrame with the conflicting columns."""
    df = create_df(spark, f"doc_id bigint, text string{extra_schema}", rows)
    return with_conflicting_columns(df.repartition(3))


def brute_force_components(
    ids: Sequence, are_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's link count and the smallest non-null id in its connected component."""
    neighbours = defaultdict(set)
    for left, right in combinations(range(len(ids)), 2):
        if are_linked(left, right):
            neighbours[left].add(right)
            neighbours[right].add(left)

    def find_component_id(node: int) -> int | None:
        visited, frontier = set(), {node}
        while frontier:
            visited |= frontier
            frontier = (
                set().union(*(neighbours[member] for member in frontier)) - visited
            )
        return min(
            (ids[member] for member in visited if ids[member] is not None), default=None
        )

    return [
        (len(neighbours[node]), find_component_id(node)) for node in range(len(ids))
    ]
