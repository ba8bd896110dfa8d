"""Helpers for generating synthetic words, texts and DataFrames."""

import random
import re

from blotter.sources.local import create_local_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c ", "x", "Ünï\xa0cödé \U0001f600 \x00  "]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "bucket",
        "records",
        "others",
        "starts",
        "ends",
        "lines",
        "line",
        "size",
        "version",
    ),
    *(
        "shard",
        "block",
        "offset",
        "copies",
        "component_id",
        "n_words",
        "n_removed",
        "grade",
    ),
    *("score", "keep", "rank", "section", "part", "item_id", "lang_pred", "a.`b"),
)


def words(text):
    return WORD_PATTERN.findall(text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


class TextGenerator(random.Random):
    """Generates synthetic text with a Zipf-like word frequency distribution."""

    def __init__(self, seed, alphabet="aeioubdgklmnprst", vocabulary=3000):
        super().__init__(seed)
        self.vocabulary = [
            "".join(self.choices(alphabet, k=self.randint(2, 12)))
            for _ in range(vocabulary)
        ]

    def words(self, num_words):
        vocab_size = len(self.vocabulary)
        return [
            self.vocabulary[int(vocab_size ** self.random()) - 1]
            for _ in range(num_words)
        ]

    def text(self, num_words):
        return " ".join(self.words(num_words))

    def edited(self, text, num_edits):
        """Apply up to ``num_edits`` random word substitutions, insertions or deletions."""
        tokens = text.split(" ")
        for _ in range(num_edits):
            index = self.randrange(len(tokens) + 1)
            tokens[index : index + self.randint(0, 1)] = self.words(self.randint(0, 1))
        return " ".join(tokens)


def documents(spark, texts, num_partitions=3):
    """Create a DataFrame of ``doc_id`` and ``text`` from a dict or an iterable of pairs."""
    rows = list(texts.items() if isinstance(texts, dict) else texts)
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def add_conflicting_columns(df):
    quoted_names = ("`" + name.replace("`", "``") + "`" for name in CONFLICTING_COLUMNS)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in quoted_names))
