"""Template-based detection of license texts, notices and names in documents, in a single pass with no shuffle."""

from collections.abc import Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, greatest, lit, sort_array, struct

from tapehouse.llm.arrays import HashLookup, to_list_array, concat_ranges
from tapehouse.llm.tasks import map_texts, broadcast_model
from tapehouse.llm.templates import Template
from tapehouse.llm.words import ALPHANUMERIC, Words

# Phrases that identify a license family anywhere in a text, mapped to their labels.
FAMILY_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
_MATCH_TYPE = "struct<template string, label string, first_word long, n_words long>"
_SCAN_SCHEMA = f"n_words long, covered long, matches array<{_MATCH_TYPE}>"


def read_templates(directory: Traversable) -> list[Template]:
    """Load each `<label>.<kind>.txt` file in a directory as a template named `<label>.<kind>` with that label."""
    markup_by_name = {
        file.name[:-4]: file.read_text(encoding="utf-8")
        for file in directory.iterdir()
        if file.name[-4:] == ".txt"
    }
    return [
        Template(name, name.rpartition(".")[0], markup)
        for name, markup in sorted(markup_by_name.items())
    ]


def load_standard_templates() -> list[Template]:
    """Return templates for the `FAMILY_NAMES` phrases (named by phrase) and for common license texts and notices."""
    family_templates = [
        Template(phrase, label, phrase) for phrase, label in FAMILY_NAMES.items()
    ]
    return family_templates + read_templates(files(__package__) / "license_templates")


def scan_licenses(
    documents_df: DataFrame, templates: Sequence[Template] | None = None
) -> DataFrame:
    """Add a `licenses` struct column describing the template matches found anywhere in each `text`.

    Its fields are `n_words`; `matches` (template, label, first_word, n_words) ordered by position, one per
    template and starting word; the distinct, sorted `labels`; and `coverage`, the fraction of words inside a match,
    which distinguishes a license file from a text that only mentions a license. Words are runs of digits, letters
    and non-ASCII characters, indexed from 0. Null or empty texts have no words and zero coverage. Rows are processed
    independently. An existing `licenses` column is overwritten; all other columns are preserved.
    """
    scanner = broadcast_model(
        documents_df.sparkSession,
        _LicenseScanner(load_standard_templates() if templates is None else templates),
    )
    scan_col = map_texts(
        lambda texts: scanner.value.scan(texts), col("text"), _SCAN_SCHEMA
    )
    licenses_col = col("licenses")
    summary_col = struct(
        licenses_col["n_words"].alias("n_words"),
        licenses_col["matches"].alias("matches"),
        sort_array(array_distinct(licenses_col["matches"]["label"])).alias("labels"),
        (licenses_col["covered"] / greatest(licenses_col["n_words"], lit(1))).alias(
            "coverage"
        ),
    )
    return documents_df.withColumn("licenses", scan_col).withColumn(
        "licenses", summary_col
    )


class _LicenseScanner:
    """Runs template automata over a batch of texts, skipping any template with a mandatory word not in the batch."""

    def __init__(self, templates: Sequence[Template]):
        if not templates:
            raise ValueError("There must be a template to look for.")
        self.templates = templates
        self.vocabulary = HashLookup(
            np.unique(
                np.concatenate([template.mandatory_words for template in templates])
            )
        )
        self.needs = [
            self.vocabulary.find(template.mandatory_words)[1] for template in templates
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        hashes, offsets = words.hashes(), words.offsets
        is_present = np.zeros(len(self.vocabulary.table), bool)
        is_present[self.vocabulary.find(hashes)[1]] = True
        raw_matches = [np.empty((3, 0), np.int64)]
        for template_idx, template in enumerate(self.templates):
            if is_present[self.needs[template_idx]].all():
                starts, lengths = template.find(hashes, offsets)
                raw_matches.append(
                    [starts, lengths, np.full(len(starts), template_idx)]
                )
        raw_matches = np.concatenate(raw_matches, axis=1)
        starts, lengths, template_indices = raw_matches[
            :, np.argsort(raw_matches[0], kind="stable")
        ]

        is_covered = np.zeros(len(hashes), bool)
        is_covered[concat_ranges(starts, lengths)] = True
        fields = {
            "template": pa.array([template.name for template in self.templates]).take(
                template_indices
            ),
            "label": pa.array([template.label for template in self.templates]).take(
                template_indices
            ),
            "first_word": starts
            - offsets[np.searchsorted(offsets, starts, side="right") - 1],
            "n_words": lengths,
        }
        matches = to_list_array(
            pa.record_batch(fields).to_struct_array(), np.searchsorted(starts, offsets)
        )
        covered_counts = np.diff(np.searchsorted(np.flatnonzero(is_covered), offsets))
        return pa.StructArray.from_arrays(
            [np.diff(offsets), covered_counts, matches],
            ["n_words", "covered", "matches"],
        )
