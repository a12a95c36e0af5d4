"""Small test corpora. All texts are synthetic, and some are deliberate edge cases."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    " \t\r\n\x0b\x0c",
    "a",
    "  two  spaces\tand\r\nbreaks \n",
    "no break   em space 　 next\u0085line too \x1c\x1f x",
    "NUL\x00inside \x00\x00 and �",
    "ÉCOLE École école İstanbul ǅ ß ﬁ",
    "日本語の文章です。次の文。🙂🙂 👩‍👩‍👧 \U000e0041",
    "<s>tags</s> <unk> <0x0A> ▁marked▁▁twice",
    "end\n\n<|endoftext|> and <|endoftext|>\n  <|endoftext|>x",
    "it's they'll  we'd 12345 3.14",
    " " * 70 + "x" + " " * 33,
    "a" * 1500,
    "ab" * 700,
    "be " * 900,
    "=" * 333 + "-" * 222,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_prose(rng: random.Random, num_words: int, words_per_line: int = 12) -> str:
    """Generate random text that passes the quality rules and has no accidental long duplicates."""
    syllables = "ba be bi do du fa ge ki lo mu né or pa ri sü ta ve".split()

    def sample_word(index):
        if index % 3 == 1:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    def sample_separator():
        return rng.choices([" ", ". ", ".\n"], [words_per_line, 1, 1])[0]

    return "".join(
        sample_word(index) + sample_separator() for index in range(num_words)
    ).rstrip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_mixed_texts(seed: int = 1) -> dict[int, str | None]:
    """Generate texts keyed by random, sparse document IDs.

    Includes clean texts, exact and near duplicates, edge cases and a widely shared passage.
    """
    rng = random.Random(seed)
    clean_texts = [generate_prose(rng, rng.randint(25, 250)) for _ in range(40)]
    shared_passage = generate_prose(rng, 90)
    texts = [
        *clean_texts,
        *rng.choices(clean_texts[:5], k=25),
        *(
            apply_random_edits(rng, rng.choice(clean_texts[5:12]), rng.randint(1, 5))
            for _ in range(40)
        ),
        *(
            f"{generate_prose(rng, 40)}\n{shared_passage}\n{generate_prose(rng, 30)}"
            for _ in range(30)
        ),
        f"{clean_texts[20]}\n{generate_prose(rng, 30)}\n{clean_texts[20]}",
        " ".join([generate_prose(rng, 80)] * 2),
        clean_texts[21].upper(),
        clean_texts[22].replace(" ", "  "),
        generate_prose(rng, 30_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:8],
    ]
    doc_ids = rng.sample(range(-1000, 100_000), len(texts) - 2) + [-(2**63), 2**63 - 1]
    rng.shuffle(doc_ids)
    return dict(zip(doc_ids, texts, strict=True))


def to_arrow_table(texts) -> pa.Table:
    """Build a documents table from an ID-to-text dict, or from pairs to allow duplicate IDs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": f"s{(doc_id or 0) % 3}",
            "n_chars": None,
        }
        for doc_id, text in pairs
    ]
    return pa.Table.from_pylist(rows, SCHEMA)


def make_documents_df(spark, texts):
    return spark.createDataFrame(to_arrow_table(texts))


def write_corpus(data_dir: Path, texts) -> str:
    pq.write_table(to_arrow_table(texts), data_dir / "documents.parquet")
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(Path(data_dir) / "documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def collect_by_id(df, *columns) -> dict:
    """Collect into a dict keyed by unique ``doc_id``: scalars for one column, otherwise tuples."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows), "a document has several rows"
    return values_by_id
