"""Small test corpora. All text is synthetic, including the garbled and low-quality samples."""

import random
import re
from collections import Counter
from functools import cache

import numpy
from pyspark.sql import functions as F

from holdfast.runtime import materialize
from holdfast.schemas import BIGINT, STRING
from tests.support import create_df

SYLLABLES = {
    "north": "sk ald fj ord ey ja ur inn hv þor vik".split(),
    "south": "ca sa mi ño lla re to ción que bo es".split(),
    "east": "ко ва ни ше ла ст ро ми жу да ль".split(),
}

# Column names that the operators use internally, added to inputs to expose name collisions.
CLASHING_COLUMNS = (
    "row node digest row_key size key spans ids kept score shard slot length offset piece count found words _salt _rank"
).split()


def generate_texts(seed, num_words, language="north"):
    """Generate a text of random one- to four-syllable words, with punctuation and line breaks."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_every_nth_word(text, n):
    return " ".join(
        f"changed{i}" if i % n == n - 1 else word for i, word in enumerate(text.split())
    )


@cache
def odd_rows():
    """Return edge-case (doc_id, text) rows.

    Covers nulls, blank text, duplicate IDs, rows and texts, unusual characters and very long texts.
    """
    texts = [
        None,
        "",
        " \t\n\v\f\r ",
        "one",
        "12345 ... 678",
        "It's  a\ttest.\n\nWe'll <|endoftext|> <s> go;\r\n x  y \n　 z\u0085 \x1c ▁ ▁▁a   end  ",
        "ΟΔΟΣ İstanbul ﬁne é ́ 語語 \U0001f9a9 \x00nul � Äb äb AB ab",
        " " * 70 + "indented",
        "x" * 3000,
        "la " * 400,
        generate_texts(1, 150),
        generate_texts(1, 150),
        replace_every_nth_word(generate_texts(1, 150), 140),
        generate_texts(2, 40_000),
        *[generate_texts(seed, 20 + 9 * seed) for seed in range(3, 20)],
    ]
    duplicate_id_rows = [
        (100, generate_texts(21, 90)),
        (100, generate_texts(21, 90)),
        (101, generate_texts(22, 30)),
        (101, generate_texts(23, 30)),
    ]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (None, generate_texts(24, 60)),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "most"),
    ]


def documents(spark, rows, languages=None):
    """Materialize (doc_id, text) rows as a multi-file table, adding null columns and columns with colliding names."""
    labelled_rows = [
        (*row, language)
        for row, language in zip(rows, languages or [None] * len(rows), strict=True)
    ]
    extra_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("bigint"),
    }
    extra_columns |= {name: F.lit(name) for name in CLASHING_COLUMNS}
    df = create_df(spark, labelled_rows, doc_id=BIGINT, text=STRING, lang=STRING)
    return materialize(df.withColumns(extra_columns).repartition(3))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return [word.encode().lower() for word in split_words(text)]


def decode_token_ids(buffer):
    return tuple(numpy.frombuffer(buffer, "<u4").tolist())


def to_multiset(df, *columns):
    """Collect the given columns (all by default) into a multiset of tuples."""
    return Counter(
        zip(*df.select(*columns or df.columns).toArrow().to_pydict().values())
    )


def connected_component_labels(num_nodes, edges):
    """Label each node with the smallest node in its connected component, using naive label propagation."""
    labels, edges = list(range(num_nodes)), list(edges)
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
