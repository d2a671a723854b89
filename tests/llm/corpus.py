"""Small test corpora. Every text, label, URL and vector in this directory is synthetic."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_words(seed: Hashable, count: int) -> list[str]:
    """Generate random synthetic words that rarely repeat."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: Hashable, count: int) -> str:
    return " ".join(generate_words(seed, count))


def replace_words(text: str, seed: Hashable, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index, word in zip(
        random.Random(str(seed)).sample(range(len(words)), num_edits),
        generate_words(("new", seed), num_edits),
    ):
        words[index] = word
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from the texts, with IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", list(enumerate(texts)))


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
