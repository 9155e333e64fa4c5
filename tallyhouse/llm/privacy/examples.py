"""Synthetic training examples for PII detection on an unlabeled corpus.

Real PII can't be shipped as a training set. Instead, synthetic identifiers and non-PII hard negatives
are inserted between phrases sampled from the corpus itself, so their offsets and labels are known.
"""

from __future__ import annotations

import json
import string
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    greatest,
    left,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    split,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyhouse.llm.common.columns import bind_once, words

# In a value format, each of these placeholders is replaced by a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "~": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}
_DATE_FORMATS = ("19##-0#-1#", "20##-1#-2#", "1#.0#.19##", "0#/2#/20##")
_CARD_FORMATS = ("#" * 16, "#### #### #### ####", "####-####-####-####")
_HASH_FORMATS = tuple("%" * length for length in (16, 20, 32, 40, 64))

# (context templates, value formats): every template is combined with every format.
_PII_TEMPLATES = (
    (
        ("{}", "{}", "call me at {}", "Tel: {}", "teléfono {}"),
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+# (###) ###-####",
            "0## #### ####",
            "0# ## ## ## ##",
        ),
    ),
    (("phone: {}", "mobile {}", "Fax {}"), ("#" * 10, "###-####", "0### #######")),
    (("{}", "{}", "SSN {}", "social security no. {}"), ("###-##-####",)),
    (
        ("{}", "{}", "{}", "card number {}", "Visa: {}"),
        (*_CARD_FORMATS, "3### ###### #####", "3" + "#" * 14),
    ),
    (("account no. {}", "passport {}", "Konto: {}"), ("#" * 8, "#" * 9, "#" * 12)),
    (("born on {}", "DOB: {}"), _DATE_FORMATS),
    (
        ("{}", "IBAN: {}"),
        (
            "DE## #### #### #### #### ##",
            "GB##^^^^" + "#" * 14,
            "FR## #### #### #### #### #### ###",
        ),
    ),
    (
        ('token = "{}"', "password={}", "api_key: {}", "secret='{}'"),
        (*_HASH_FORMATS, "*" * 10, "*" * 28, "~~~~~~##!", "~" * 9),
    ),
    (("Bearer {}",), (*_HASH_FORMATS, "*" * 40)),
    (
        ("{}", "{}", "key={}"),
        ("AKIA" + "^" * 16, "AIza" + "*" * 35, "ghp_" + "*" * 36, "sk-" + "*" * 32),
    ),
    (
        ("{}", "{}", "from {}"),
        (
            "%%:%%:%%:%%:%%:%%",
            "2###:%%%:%%%%:%%%%:%%%:%%%%:%%:%%%%",
            "2###:%%%:%%%%::%%%%:%",
        ),
    ),
    (
        ("{}", "write to {}"),
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~~(at)~~~~~.de",
            "~~~ at ~~~~ dot org",
            "~é~@~~ü~.fr",
        ),
    ),
)
_NON_PII_TEMPLATES = (
    (
        ("{}", "{}", "on {}", "date: {}"),
        (*_DATE_FORMATS, "19##-20##", "(19##-19##)", "20##-0#-1# 1#:3#:0#"),
    ),
    (
        ("{}", "{} EUR", "total: {}", "{} people"),
        ("# ### ###", "##.###.###", "#####.##", "#" * 7, "#" * 9),
    ),
    (
        ("{}", "{}", "x={}"),
        (
            "#.########",
            "1" + "#" * 9,
            "1" + "#" * 12,
            "# # # # # # # #",
            "## ## ### # ## ##",
        ),
    ),
    (
        ("order no. {}", "tracking number {}", "invoice: {}", "serial {}"),
        (*_CARD_FORMATS, "#" * 10, "###-#######-#######"),
    ),
    (("{}", "ISBN {}"), ("978-#-###-#####-#", "978" + "#" * 10)),
    (("{}", "version {}"), ("1#.#.#####.####", "20##.##.#.####")),
    (
        ("{}", "commit {}", "sha256: {}"),
        (*_HASH_FORMATS, "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%"),
    ),
    (
        ("{}", "{}"),
        (
            "~~~~~-~~-~~~-~~~~~~~",
            "~~~~~~_~~~~~_~~~~~~",
            "get~~~~By~~~~~And~~~~",
            "~" * 17,
            "~" * 21,
        ),
    ),
    (
        ("{}", "see {}"),
        (
            "https://~~~~~.com/~~~~/~~~~~~~~/###",
            "/usr/~~~~~/~~~/~~~~~~~",
            "1#:3#:0#",
            "add::face",
        ),
    ),
    (
        ("Note: {}", "name={}", 'class="{}"', "color: {}"),
        ("~" * 7, "~" * 11, "%" * 6, "~~~~-~~~#"),
    ),
)
_TEMPLATE_SCHEMA = "struct<setting: array<string>, form: string, private: boolean>"
_ENDINGS = (" ", " ", " ", "\n", ". ", ", ", "! ", "; ")
_CONTEXT_WORDS, _CONTEXT_CHARS = 5, 200


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 6000, max_contexts: int = 500, seed: int = 0
) -> DataFrame:
    """Generate (text, start, end, private) rows, each with one synthetic value between corpus phrases.

    Args:
        num_examples: Number of rows to generate.
        max_contexts: Maximum number of documents to take a context phrase from. Sampled by text hash.
    """
    spark = docs.sparkSession

    def random_index(size: Column | int, *salts: Column | str) -> Column:
        return pmod(xxhash64(lit(seed), "id", *map(lit, salts)), lit(size)).cast("int")

    def fill_placeholder(char: Column, index: Column) -> Column:
        alphabet = coalesce(
            *(
                when(char == placeholder, chars)
                for placeholder, chars in _ALPHABETS.items()
            ),
            char,
        )
        return substr(alphabet, random_index(F.length(alphabet), index) + 1, lit(1))

    templates = [
        {"setting": context.split("{}"), "form": value_format, "private": is_pii}
        for is_pii, groups in ((True, _PII_TEMPLATES), (False, _NON_PII_TEMPLATES))
        for group in groups
        for context, value_format in product(*group)
    ]
    phrases = ["", *_sample_phrases(docs, max_contexts, seed)]
    examples = spark.range(num_examples, numPartitions=1)
    for name, dtype, choices, choice_index in (
        ("recipe", _TEMPLATE_SCHEMA, templates, col("id") % len(templates)),
        ("leading", "string", phrases, random_index(len(phrases), "leading")),
        ("trailing", "string", phrases, random_index(len(phrases), "trailing")),
    ):
        choices_array = from_json(lit(json.dumps(choices)), f"array<{dtype}>")
        lookup = spark.range(1, numPartitions=1).select(
            posexplode(choices_array).alias("number", name)
        )
        examples = examples.withColumn("number", choice_index).join(
            broadcast(lookup), "number"
        )
    examples = examples.select("id", "leading", "trailing", "recipe.*")

    prefix = concat("leading", lit(" "), col("setting")[0])
    value = concat_ws("", transform(split("form", ""), fill_placeholder))
    suffix = concat(
        col("setting")[1],
        lit(list(_ENDINGS))[random_index(len(_ENDINGS), "ending")],
        "trailing",
    )
    text = concat(prefix, value, suffix)
    uppercase_text = translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return examples.select(
        when(random_index(6, "shouted") == 0, uppercase_text)
        .otherwise(text)
        .alias("text"),
        F.length(prefix).alias("start"),
        (F.length(prefix) + F.length("form")).alias("end"),
        "private",
    )


def _sample_phrases(docs: DataFrame, max_docs: int, seed: int) -> list[str]:
    """Sample a short phrase from a random position in each of at most `max_docs` documents."""
    sampled = docs.select("text").withColumn(
        "draw", shiftrightunsigned(xxhash64(lit(seed), "text"), 1)
    )
    # Downsample first so that only a small multiple of `max_docs` rows is shuffled for the final selection.
    sampled = sampled.filter(
        col("draw") < 2.0**63 * min(1, 2 * max_docs / max(1, docs.count()))
    )

    def extract_phrase(all_words: Column) -> Column:
        start = 1 + col("draw") % greatest(F.size(all_words), lit(1))
        return left(
            concat_ws(" ", F.slice(all_words, start.cast("int"), _CONTEXT_WORDS)),
            lit(_CONTEXT_CHARS),
        )

    phrases = sampled.select(
        "draw", bind_once(words("text"), extract_phrase).alias("phrase")
    ).distinct()
    return [
        row.phrase
        for row in phrases.orderBy("draw", "phrase").limit(max_docs).collect()
    ]
