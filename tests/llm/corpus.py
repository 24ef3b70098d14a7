"""Small test corpora. All texts, benchmark items and URLs are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from churnwell.llm.tokenizer import default_tokenizer_file
from tests.made_up import make_df

SYLLABLES = {
    "aa": "ka lo mi ta ru sen pol di".split(),
    "bb": "über schö ein ach ung zu keit ß".split(),
    "cc": "ми ра то вел ско ну же да".split(),
}

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string"},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two WORDS",
    "1234 #### <|> 56.7",
    "nul\x00byte\x1cand\x85wide\xa0 spaces\u3000 \n\n  here\u2028 it's",
    "ÀÉ İ ẞ Σ 漢字 \U0001f600\U0001f600 \ufeff",
    "a line\na line\r\na line\n \n \nends <|endoftext|> here ",
    "a" * 1_500,
    "ab " * 700,
]


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate sentences and lines of synthetic words. Different seeds produce different texts."""
    rng = Random(f"{language}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def generate_edge_case_corpus() -> dict[str, list[tuple]]:
    """Generate plain documents, duplicates, shared and benchmark passages, a very long text and ``EDGE_CASE_TEXTS``."""
    benchmark_items = [
        generate_text(900 + index, n_words)
        for index, n_words in enumerate((40, 13, 5, 25))
    ]
    texts = [
        (generate_text(seed, 60 + 7 * seed, language), language)
        for seed in range(15)
        for language in SYLLABLES
    ]
    shared_passage = generate_text(500, 90, "bb")
    texts += [
        (texts[0][0], "aa"),
        (texts[0][0].upper(), None),
        (texts[30][0] + " ka", "aa"),
        (
            f"{generate_text(501, 80, 'bb')} ä{shared_passage}ä {generate_text(502, 70, 'bb')}",
            "bb",
        ),
        (
            f"{generate_text(503, 90, 'bb')} Ĥ{shared_passage}ö {generate_text(504, 60, 'bb')}",
            "bb",
        ),
        (f"{generate_text(505, 50)} {benchmark_items[0].upper()}", "aa"),
        (
            f"{benchmark_items[2]} {generate_text(506, 900)} {benchmark_items[1].replace(' ', ' -- ')}",
            "aa",
        ),
        (generate_text(507, 170_000), "aa"),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "http://example.com",
        "http://example.com?/en/",
        "HTTPS://WWW.Example.COM/en/a?b#c",
        "http://a.www.example.com/en/",
        "http://awww.example.com/en/x",
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://example.com:80/en/",
        "://net/es/",
        "http://İ.net/fr/\nx://com/",
        "http://.net/fr",
        "http:///en/",
    ]
    return {
        "documents": [
            (7 * n - 20, text, lang, "made up", len(text or ""))
            for n, (text, lang) in enumerate(texts)
        ],
        "benchmark": [
            *enumerate(benchmark_items, 8),
            (100, benchmark_items[0]),
            (100, benchmark_items[1]),
            (None, benchmark_items[3]),
            (1, None),
            (2, "?!"),
        ],
        "pages": list(enumerate(urls)),
    }


def write_corpus(data_dir: Path, tables: dict[str, Sequence[tuple]]) -> str:
    """Write each table as two Parquet files and return the data directory."""
    for name, columns in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            rows = [
                dict(zip(columns, row, strict=True))
                for row in tables.get(name, [])[part::2]
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, pa.schema(columns)),
                data_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, bytes]:
    """Return each document's UTF-8 bytes keyed by ``doc_id``, without using Spark."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: (row["text"] or "").encode() for row in rows}


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ids starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def make_edge_case_df(spark: SparkSession, text: str, *extra_cols: str) -> DataFrame:
    """Create five rows: two exact duplicates, a different text with the same id, and two with null ids. The schema
    also includes ``extra_cols`` and a column whose name needs quoting, all set to ``"mine"``.
    """
    rows = [
        (1, text),
        (1, text),
        (1, generate_text(77, 80)),
        (None, None),
        (None, generate_text(78, 80)),
    ]
    extra_ddl = ", ".join(f"`{name}` string" for name in ("a.b c", *extra_cols))
    return make_df(
        spark,
        [(*row, *["mine"] * (len(extra_cols) + 1)) for row in rows],
        f"doc_id long, text string, {extra_ddl}",
    )


def reference_token_ids(text: str) -> list[int]:
    """Encode the full text directly with the tokenizer library and append the EOS token id."""
    return [*_load_tokenizer().encode(text, add_special_tokens=False).ids, 0]


@cache
def _load_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())
