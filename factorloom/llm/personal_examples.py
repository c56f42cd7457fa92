"""Generate synthetic training data for the personal data tagger when a corpus has no annotations.

Synthetic PII values and similar-looking negative examples are inserted into corpus snippets, so the
tagger learns to treat the corpus's own vocabulary and punctuation as non-PII.
"""

from __future__ import annotations

import re
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.personal_data import FINDINGS_TYPE, Finding

SNIPPET_CHARS = 100

# Fractions of snippets that are title-cased or repeat a word, so neither is mistaken for a name.
HEADING_SHARE = 0.3
REPEATED_WORD_SHARE = 0.1

# In a template, « and » delimit the PII value. Each placeholder below expands to one random
# character, and § expands to a capitalised word.
_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "~": digits + "abcdef",
    "*": digits + ascii_letters,
}

PII_TEMPLATES = {
    "person": (
        "Mr. «§ §»",
        "Mrs. «§»",
        "Ms. «§ §»",
        "Dr. «§ §»",
        "Dear «§ §»,",
        "my name is «§ §»",
        "Herr «§ §»",
        "Frau «§»",
        "Monsieur «§»",
        "Madame «§ §»",
        "Señor «§ §»",
        "Señora «§»",
    ),
    "address": (
        "«### § Street»",
        "«## § Avenue»",
        "«#### § § Road»",
        "«# § Lane»",
        "«## rue §»",
    ),
    "account": (
        f"«{'#' * 16}»",
        f"account «{'#' * 12}»",
        "«#### #### #### ####»",
        "«####-####-####-####»",
        f"IBAN «^^{'#' * 20}»",
    ),
    "national_id": ("«###-##-####»", "SSN: «###-##-####»", "passport «^########»"),
    "local_phone": (
        "«(###) ###-####»",
        "«###-###-####»",
        "call «###-####»",
        "Tel. «0### #######»",
    ),
    "secret": (
        f'token = "«{"~" * 40}»"',
        f"secret: «{'~' * 32}»",
        f"api_key=«{'*' * 32}»",
        f"Bearer «{'*' * 40}»",
        f'password = "«{"*" * 11}#»"',
    ),
}
NEGATIVE_TEMPLATES = (
    "version #.#",
    "Version ##.#.#.",
    "in ####,",
    "on ####-##-##",
    "##/##/####",
    "at ##:##",
    "$###.##",
    "#,###,###",
    "pages ###-###",
    "####-####",
    "## § §",
    "Chapter #. §",
    "(####)",
    "###",
    "ISBN 978-#-##-######-#",
    f"commit {'~' * 40}",
    "^^-^^ #.#",
    "## + ## = ###",
    "build ###.#.##.#",
    "www.§.org",
    "The § § §",
    'title = "§"',
)


def generate_labelled_examples(
    docs: DataFrame, n_examples: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ``spans`` rows: two thirds from `PII_TEMPLATES`, the rest negatives.

    Snippets come from at most `n_examples` documents, sampled by hash. Words containing a digit or
    ``@`` are removed, as they may be unlabelled personal data. Null and empty texts are skipped; if
    there are no snippets, the templates are used without context. The same corpus and `seed` give
    the same table.
    """
    sample_hash = F.xxhash64("text", F.lit(seed))
    start = (
        F.pmod("luck", F.greatest(F.length("text") - SNIPPET_CHARS, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    sampled = (
        docs.filter("text != ''")
        .select(sample_hash.alias("luck"), "text")
        .select("luck", F.substring("text", start, F.lit(SNIPPET_CHARS)).alias("scrap"))
        .orderBy("luck", "scrap")
        .limit(n_examples)
    )
    snippets = [re.sub(r"\S*[\d@]\S*", "", row.scrap) for row in sampled.collect()] or [
        ""
    ]
    rng = Random(seed)
    kinds = [*PII_TEMPLATES, *[None] * (len(PII_TEMPLATES) // 2)]
    examples = [
        _generate_example(rng, snippets[i % len(snippets)], kinds[i % len(kinds)])
        for i in range(n_examples)
    ]
    rows = pa.array(examples, pa.struct({"text": pa.string(), "spans": FINDINGS_TYPE}))
    return docs.sparkSession.createDataFrame(pa.Table.from_struct_array(rows))


def _generate_example(
    rng: Random, snippet: str, kind: str | None
) -> tuple[str, list[Finding]]:
    def expand_placeholder(char: str) -> str:
        if char != "§":
            return rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char))
        alphabets = ("bdfghklmnprstvz", "aeiou") * 5
        return "".join(map(rng.choice, alphabets[: rng.randint(3, 10)])).capitalize()

    context = (
        snippet.title()
        if kind != "person" and rng.random() < HEADING_SHARE
        else snippet
    )
    words = re.sub("[«»]", '"', context).split(" ")
    if rng.random() < REPEATED_WORD_SHARE:
        words += [rng.choice(words)] * 10
    template = rng.choice(PII_TEMPLATES.get(kind, NEGATIVE_TEMPLATES))
    rendered = "".join(map(expand_placeholder, template)) + rng.choice(
        ["", "", "", ".", ",", "!"]
    )
    words.insert(rng.randint(0, len(words)), rendered)
    if kind is None:
        return " ".join(words), []
    before, value, after = re.split("[«»]", " ".join(words))
    return before + value + after, [(kind, len(before), len(before + value))]
