"""Small test corpora. All texts are synthetic, and some are deliberately corrupted."""

import random
import re
import zlib
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' own columns.
CONFLICTING_COLUMNS = (
    "kept",
    "key",
    "rank",
    "score",
    "ids",
    "shard",
    "home",
    "node",
    "x",
    "row",
    "a.b",
)

LONG_TEXT = " ".join(f"w{n * n % 50_021}" for n in range(60_000))
EDGE_CASE_ROWS = [
    (None, "a row without an id", "en", "web"),
    (-(2**63), None, None, None),
    (2**63 - 1, "", "en", "web"),
    (1001, " \t\r\n", "en", None),
    (1002, LONG_TEXT, "en", "web"),
    (1003, "x" * 50_000, None, "web"),
    (1004, "Twice the very same row.", "en", "books"),
    (1004, "Twice the very same row.", "en", "books"),
    (1005, "ÉTÉ\u00a0Ünï\0code\u2003<|endoftext|> 😀 e\u0301 \x1c\x85!", "fr", "books"),
]
EDGE_CASE_IDS = sorted(row[0] for row in EDGE_CASE_ROWS[1:])


def make_df(spark, rows, schema):
    """Create a DataFrame, padding rows shorter than ``schema`` with trailing nulls."""
    names = [field.split()[0] for field in schema.split(", ")]
    padded = [(*row, *[None] * len(names)) for row in rows]
    columns = {name: [row[i] for row in padded] for i, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)


def make_documents(spark, rows, num_partitions=3):
    return make_df(spark, list(rows), DOCUMENTS_SCHEMA).repartition(num_partitions)


def generate_text(
    seed, num_words, syllables=("th", "er", "on", "an", "re", "ing", "st", "ou")
):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def lowercase_ascii(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold_index(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def max_feasible_share(mixed, source_weights, domain, target_weight):
    """Return the largest token share at which ``domain`` can reach ``target_weight``.

    Each source fills its quota in descending order of domain membership probability.
    """
    scored = mixed.assign(
        p=[dict(membership)[domain] for membership in mixed.membership]
    )
    shares = np.linspace(0, 1, 1001)
    total_tokens = mixed.n_tokens.sum()
    domain_tokens = np.zeros(len(shares))
    for source, rows in scored.sort_values("p", ascending=False).groupby("source"):
        quota = (
            shares
            * total_tokens
            * source_weights[source]
            / sum(source_weights.values())
        )
        cum_tokens, cum_domain_tokens = (
            np.cumsum([0, *counts])
            for counts in (rows.n_tokens, rows.n_tokens * rows.p)
        )
        domain_tokens += np.interp(quota, cum_tokens, cum_domain_tokens, right=-np.inf)
    return shares[domain_tokens >= target_weight * shares * total_tokens].max()


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(members) for node, members in components.items()}
