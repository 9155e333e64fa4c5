"""Small test corpora and helpers. All text defined here is synthetic."""

import random

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "_key _lane _source _size _place _stretch _quota _identity _repeats _spans _site _salt key count size n root "
    "first fingerprint kept perplexity good stratum digest route kind id vector host rule spans n_tokens n_words a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "  it's they'll   I'M we'd've  ",
    "line\n\n line \nline\n",
    "é e\u0301 \u0301 İSTANBUL ΟΔΥΣΣΕΥΣ straße ǅ ﬁ",
    "no\xa0break \xa0 here \u3000 wide \u2028 \x85 \x1c \x1f \u200b \ufeff",
    "中文 文本，没有 空格。 😀 👩\u200d👩\u200d👧 𝒳 ▁ ▁▁x",
    "a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> </w> <s> <0x41> <unk>",
    "\x00 \x01 12345 3.14 ½ ²",
    "a" * 5000,
    "ab" * 3000 + " " * 300 + "!" * 500,
]


def generate_text(seed, num_words, vocabulary=400):
    """Generate sentences of synthetic words with Zipfian frequencies."""
    syllables = "ka lo mi ren tu sa vel on di pra".split()
    lexicon = [
        "".join(syllables[int(digit)] for digit in str(word_id))
        for word_id in range(vocabulary)
    ]
    rng = random.Random(seed)
    words = rng.choices(
        lexicon, [1 / (rank + 2) for rank in range(vocabulary)], k=num_words
    )
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def documents(spark, texts):
    """Create a documents DataFrame from `texts`, with `doc_id` starting at 0."""
    return spark.createDataFrame(
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df):
    """Add columns whose names could collide with an operator's own columns."""
    extra_cols = (
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *extra_cols, "map('a', 1) AS settings")


def read_sample_rows(sample_dir, table_name):
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()


def collect_by_doc_id(df, column):
    """Collect a column into a dictionary keyed by `doc_id`."""
    return dict(df.select("doc_id", column).collect())
