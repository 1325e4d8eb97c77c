"""Small test corpora for the text operators. All texts and labels are synthetic."""

import random
import re

from featurecast.operators.lookup import BROADCAST_SETTING
from featurecast.runtime.frames import create_local_df

SYLLABLES = {
    "north": "ka ri vo len tus mi ash or be nul".split(),
    "south": "ção de lu pé ya xi qua zo fê gu".split(),
    "east": "жи ко да ну ре ст ви мо ша лю".split(),
}

# Disable broadcast joins so that every join takes the code path used when both sides are large.
NO_BROADCASTS = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}

# Output and intermediate column names used by the operators, plus names that need quoting.
CLASHING_NAMES = (
    *"score label weight text_key doc spread _salt kept unwanted node class_id leads".split(),
    *"page site lines shelves seed place tokens length piece item n_words held_out".split(),
    "with.dot",
    "with `tick",
)


def generate_text(seed, n_words=60, language="north"):
    """Generate sentences of random pseudo-words, four sentences per line."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = [
        ".\n" if i % 32 == 31 else ". " if i % 8 == 7 else " " for i in range(n_words)
    ]
    return "".join(
        word + sep for word, sep in zip(words, separators, strict=True)
    ).strip()


def replace_words(text, positions, replacement="zzz"):
    """Replace the words at the given zero-based positions with ``replacement``."""
    word_indices = iter(range(len(text)))
    return re.sub(
        r"\w+",
        lambda match: replacement if next(word_indices) in positions else match[0],
        text,
    )


def documents(spark, texts):
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def make_labels_df(spark, labels, data_type="int"):
    """Create a DataFrame of labels with sequential ``doc_id`` values starting at 0."""
    return create_local_df(spark, enumerate(labels), f"doc_id long, label {data_type}")


def with_clashing_columns(df):
    """Add a string column for each name in ``CLASHING_NAMES`` that ``df`` does not already have."""
    missing_cols = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.selectExpr("*", *["'extra'"] * len(missing_cols)).toDF(
        *df.columns, *missing_cols
    )


def make_edge_case_documents(spark, text, long_text):
    """Create a DataFrame of edge-case documents.

    Covers null, empty, blank and long texts, a null ID, a duplicate row and column name collisions.
    """
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, text),
        (4, text),
        (4, text),
        (5, long_text),
    ]
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def collect_by_doc_id(df, expected_count=None):
    """Collect rows into a dict keyed by ``doc_id``, asserting the row count if one is given."""
    rows = df.collect()
    assert expected_count in (None, len(rows))
    return {row.doc_id: row for row in rows}
