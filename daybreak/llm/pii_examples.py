"""Generate a small synthetic training set for the PII tagger when no labelled data is available.

Synthetic PII and hard negatives are inserted into corpus excerpts, so that the tagger also learns
what the corpus's ordinary text looks like. All inserted values are randomly generated.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from daybreak.llm.pii import CUE_WORDS, Span
from daybreak.llm.sampling import excerpt, bottom_k_sample

# Templates by PII kind; guillemets delimit the PII span. A placeholder in braces is a letter and a
# count for random characters (see _ALPHABETS), "word" for a random word, or a CUE_WORDS group name
# for a word from that group. A capitalised placeholder produces a capitalised value.
PII_TEMPLATES = {
    "email": (
        "«{word}.{word}@{word}.{l3}»",
        "«{word}.{d2}@{word}{d1}.{word}.{l3}»",
        "«{Word}{d2}@{word}.{l2}»",
        "«{word} [at] {word} [dot] {l3}»",
        "«{word}.{word} (at) {word} (dot) {l3}»",
        "«{word}[at]{word}.{l3}»",
    ),
    "phone": (
        "«({d3}) {d3}-{d4}»",
        "«{d3}-{d3}-{d4}»",
        "«{d3}.{d3}.{d4}»",
        "«+{d1} ({d3}) {d3}-{d4}»",
        "«+{d2} {d2} {d4} {d4}»",
        "{Phone}: «{d4} {d7}»",
        "{phone} «{d2} {d2} {d2} {d2} {d2}»",
    ),
    "ssn": ("«{d3}-{d2}-{d4}»", "SSN: «{d3}-{d2}-{d4}»"),
    "iban": (
        "«{u2}{d20}»",
        "«{u2}{d2}{u4}{d14}»",
        "«{u2}{d2} {d4} {d4} {d4} {d4} {d2}»",
    ),
    "secret": (
        '{secret} = "«{h32}»"',
        '{secret} = "«{h40}»"',
        "{secret}: «{m24}»",
        "{Secret} «{m40}»",
        "«{u4}{c16}»",
        "«{l3}_{m36}»",
    ),
    "name": (
        "{Title}. «{Word} {Word}»",
        "{Title} «{Word} {Word}»",
        "{Title}. «{Word}» {word}",
        "{Name}: «{Word} {Word}»",
        "my name is «{Word} {Word}»",
    ),
    "address": (
        "«{d2} {Word} {Street}»",
        "«{d3} {Word} {Street}»",
        "«{d4} {Word} {Word} {Street}»",
    ),
}

# Non-PII values that resemble PII. IP addresses and card numbers are included because validation
# checks identify them more reliably than word shape does.
HARD_NEGATIVE_TEMPLATES = (
    *(
        "{d1}",
        "{d2}",
        "{d3}",
        "{d4}",
        "{d6}",
        "{d10}",
        "({d4})",
        "{d4}-{d4}",
        "{d3}-{d3}",
        "+{d2}",
    ),
    *(
        "{d4}-{d2}-{d2}",
        "{d2}.{d2}.{d4}",
        "{d2}/{d2}/{d4}",
        "{d2}:{d2}:{d2}",
        "{d2} {Word} {d4}",
    ),
    *(
        "${d3}.{d2}",
        "{d1},{d3},{d3}",
        "{d2}%",
        "{Word} {d1}.{d1}",
        "v{d1}.{d2}.{d1}",
        "#{d5}",
    ),
    *(
        "{d3}.{d2}.{d3}.{d2}",
        "{d3}.{d3}.{d3}.{d3}",
        "{d2}.{d1}.{d2}.{d3}",
        "{d16}",
        "{d15}",
    ),
    *("{d4} {d4} {d4} {d4}", "{d4}-{d4}-{d4}-{d4}", "{d2} {d2} {d2} {d2}"),
    *("{d3}-{d1}-{d4}-{d4}-{d1}", "{word} {h40}", "{h8}-{h4}-{h4}-{h12}"),
    *(
        "{Word} {Word} {Word}",
        "{u3} {Word} {Word}",
        "{u2} {u2}-{u2} {d1}.{d1}",
        "{Word} (c) {d4}",
    ),
    *(
        "{Word}: {Word} {Word}",
        "{u4}-{Word}-{Word}: {u3}-{d1}.{d1}",
        "{u2}{d2}",
        "{word}{d2}",
    ),
    *(
        "https://{word}.{l3}/{word}/{d4}",
        "www.{word}.{l3}",
        "{word}.{l3}",
        "@{word}",
        "[{u5}]",
    ),
    *('{word} = "{word}"', "{word} = {d3}", "{word}_{word}", "{street}", "{Sign}"),
    *("{secret} {word}", "{Secret} {word}", "{phone} {word}", "{name} {word}"),
)

# Text styles most prone to false positives: headings, short sentences, tables and noise.
PLAIN_TEXT_TEMPLATES = (
    "{Word} {word} {l2} {word}, {word} {l3} {word}. {Word} {l1} {word} {word}",
    "{Word} {L3} {Word} {L2} {Word} {Word} {Word} {L4} {Word} {L6} {Word} {Word}",
    "{L2}. {Word} {word}. {L3}. {Word}. {Word} {word}. {L4}. {Word} {Word}",
    "{L2}. {Word}. {Word} {L2}. {Word} {Word} {L3}. {Word} {word} {L4}. {Word} {word}",
    "{u5}!! {u2} {u12}!! {u20} {u4}. {u16}.!!",
    "{Word} | {word}. | {Word} | {d2} | {Word} {Word} | {l14}",
    "{l16}{s3} {Word}{s3} {word},{s3} {L20}{s1} {l24} {l32}",
)

_ALPHABETS = {
    "d": string.digits,
    "h": string.digits + "abcdef",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "c": string.ascii_uppercase + string.digits,
    "m": string.ascii_letters + string.digits,
    "s": "#$%&*!?",
}


def generate_labelled_table(
    documents: DataFrame, num_rows: int = 1_600, excerpt_chars: int = 160, seed: int = 0
) -> DataFrame:
    """Generate ``num_rows`` examples for ``pii.train`` from excerpts of the ``text`` column."""
    sample_hash = xxhash64("text", lit(seed))
    valid_df = documents.filter(col("text").isNotNull())
    excerpts = bottom_k_sample(
        valid_df, excerpt("text", excerpt_chars, sample_hash), sample_hash, num_rows
    )
    examples = [
        {"text": text, "spans": [span._asdict() for span in spans]}
        for text, spans in generate_labelled_texts(excerpts, num_rows, seed)
    ]
    return documents.sparkSession.createDataFrame(pa.Table.from_pylist(examples))


def generate_labelled_texts(
    excerpts: Sequence[str], num_rows: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate labelled texts, each with one PII span, two hard negatives and some plain text."""
    rng = random.Random(seed)
    kinds = list(PII_TEMPLATES)
    examples = []
    for index in range(num_rows):
        base_text = excerpts[index] if index < len(excerpts) else ""
        # PII already in the corpus is unlabelled, so drop words that contain a digit or "@".
        words = [word for word in base_text.split() if not re.search("[0-9@]", word)]
        kind = kinds[index % len(kinds)]
        negative_templates = rng.choice(PLAIN_TEXT_TEMPLATES), *rng.sample(
            HARD_NEGATIVE_TEMPLATES, 2
        )
        for template in (*negative_templates, rng.choice(PII_TEMPLATES[kind])):
            suffix = rng.choice(("", "", "", ".", ","))
            words.insert(
                rng.randint(0, len(words)),
                _fill_template(template + suffix, rng, marks="\t"),
            )
        before, value, after = " ".join(words).split("\t")
        examples.append(
            (before + value + after, [Span(kind, len(before), len(before + value))])
        )
    return examples


def _fill_template(template: str, rng: random.Random, marks: str = "") -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        name = placeholder[1].lower()
        count = placeholder[2]
        if name in CUE_WORDS:
            word = rng.choice(CUE_WORDS[name])
        elif count:
            word = "".join(rng.choices(_ALPHABETS[name], k=int(count)))
        else:
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return word.capitalize() if placeholder[1][0].isupper() else word

    return re.sub(
        r"\{([A-Za-z]+)(\d*)\}", fill_placeholder, re.sub("[«»]", marks, template)
    )
