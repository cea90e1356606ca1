"""Generate synthetic training data for the PII tagger when no annotated texts are available.

Synthetic names, addresses and numbers are injected into corpus passages, once with contextual cues and then without.
Synthetic products and order numbers are injected the same way but left unlabelled, as hard negatives. A mention
without context is therefore ambiguous, which forces the tagger to learn to use its skip edges.
"""

import re
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, explode, lit, sequence, xxhash64

from orderlens.llm.expressions import SPANS_SCHEMA
from orderlens.llm.pii_patterns import Span
from orderlens.llm.rows import sample_passages, with_struct_fields
from orderlens.llm.texts import decode, map_texts
from orderlens.sources.scratch import materialize

# Templates that introduce each kind; None holds hard negatives. Brackets mark the span, and # is a random digit.
_INTRODUCTION_TEMPLATES = {
    "name": (
        *(
            "My name is [{first} {last}].",
            "Name: [{first} {last}],",
            "Dear [{first} {last}],",
            "Dear [{last}],",
        ),
        *(
            "Mr [{last}]",
            "Mr. [{first} {last}]",
            "Mrs. [{last}]",
            "Dear Ms [{last}],",
            "Ms. [{first} {last}]",
        ),
        *(
            "Dr. [{last}]",
            "Dr [{first} {last}]",
            "Prof. [{last}]",
            "patient [{first} {last}]",
        ),
        *(
            "signed by [{first} {last}]",
            "please contact [{first} {last}]",
            "Regards,\n[{first} {last}]\n",
        ),
        *(
            "Herr [{last}]",
            "Frau [{first} {last}]",
            "Mein Name ist [{first} {last}].",
            "Monsieur [{last}]",
        ),
        *(
            "Madame [{first} {last}]",
            "Je m'appelle [{first} {last}].",
            "Señor [{last}]",
            "Me llamo [{first} {last}].",
        ),
    ),
    "address": (
        *(
            "lives at [## {last} Street]",
            "Address: [### {last} Avenue],",
            "[#### {last} Road],",
            "[# {last} Lane]",
        ),
        *(
            "ship to [### {last} Street].",
            "habite [## rue {last}]",
            "[Calle {last} ##],",
            "wohnt [{last} Straße ##]",
        ),
    ),
    "id_number": (
        *(
            "SSN [###-##-####]",
            "SSN: [###-##-####].",
            "social security number [###-##-####]",
            "tax ID [{number}]",
        ),
        *(
            "passport number [{number}]",
            "Passport: [{number}],",
            "account number [{number}]",
        ),
        *("customer ID: [{number}]", "member ID [{number}]"),
    ),
    "local_phone": (
        *(
            "call [###-###-####]",
            "call me at ([###) ###-####]",
            "Phone: [### ### ####].",
            "phone ([###) ###-####]",
        ),
        *(
            "Tel. [0### #######]",
            "mobile [0#### ######]",
            "Telefon: [0###/######]",
            "tél. [0# ## ## ## ##]",
        ),
    ),
    None: (
        *(
            "the [{last}] project",
            "made by [{first} {last}] Inc.",
            "near [{last}]",
            "the new [{first} {last}]",
        ),
        *(
            "in [{last}],",
            "[{first} {last}]",
            "[{last}]",
            "order number [{number}]",
            "invoice [{number}]",
        ),
        *(
            "ISBN [###-#-###-#####-#]",
            "version [#.##.#]",
            "on [20##-0#-1#]",
            "page [###]",
            "about [##,###] items",
        ),
        *(
            "in [19##]",
            "[##] percent",
            "dear reader,",
            "the name of the",
            "contact us",
            "down the street",
            "call it",
        ),
    ),
}
# Templates for additional mentions of an introduced word or number.
_MENTION_TEMPLATES = {
    "{last}": (
        "[{last}]",
        "[{last}]",
        "[{last}],",
        "[{last}].",
        "[{upper}]",
        "[{lower}##]",
    ),
    "{number}": ("[{number}]", "([{number}])", "[{number}]."),
}
_PASSAGE_CHARS = 500


def generate_pii_examples(
    documents: DataFrame,
    max_passages: int = 1_000,
    num_variants: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Generate ``num_variants`` rows of ``text`` and ``spans`` for each of up to ``max_passages`` sampled passages."""
    passages_df = sample_passages(documents, max_passages, _PASSAGE_CHARS, seed)
    variants_df = passages_df.select(
        "passage", explode(sequence(lit(1), lit(num_variants))).alias("variant")
    )
    seeded_passage = concat_ws(
        " ", xxhash64(lit(seed), "variant", "passage"), "passage"
    )
    example_col = map_texts(
        seeded_passage,
        lambda texts: [_inject_synthetic_pii(decode(text)) for text in texts],
        f"text string, spans {SPANS_SCHEMA}",
    )
    return materialize(
        with_struct_fields(variants_df, example_col).select("text", "spans")
    )


def _inject_synthetic_pii(seeded_passage: str) -> tuple[str, list[Span]]:
    """Insert synthetic entities between the words of a passage, using its first word as the random seed."""
    seed, *words = seeded_passage.split(" ")
    rng = Random(seed)
    # Simulate headings and all-caps text so the tagger learns that a long capitalised run is not a name.
    if rng.random() < 0.5:
        start = rng.randrange(len(words))
        run = slice(start, start + rng.randint(3, 20))
        words[run] = map(rng.choice([str.capitalize, str.upper]), words[run])
    segments: list[tuple[str | None, str]] = [
        (None, re.sub(r"[\[\]]", "", word)) for word in words
    ]
    for kind in rng.choices(
        list(_INTRODUCTION_TEMPLATES), weights=(3, 1, 1, 1, 8), k=rng.randint(0, 4)
    ):
        for phrase in _generate_phrases(kind, rng):
            segments.insert(rng.randint(0, len(segments)), (kind, phrase))
    text, spans = "", []
    for kind, phrase in segments:
        if kind:
            spans.append(
                Span(
                    kind,
                    len(text) + phrase.index("["),
                    len(text) + phrase.index("]") - 1,
                )
            )
        text += re.sub(r"[\[\]]", "", phrase) + " "
    return text.rstrip(" "), spans


def _generate_phrases(kind: str | None, rng: Random) -> list[str]:
    """Generate an introduction for one synthetic entity, plus up to three mentions without context."""
    templates = [rng.choice(_INTRODUCTION_TEMPLATES[kind])]
    for placeholder, mention_templates in _MENTION_TEMPLATES.items():
        if placeholder in templates[0] and kind != "address":
            templates += rng.choices(mention_templates, k=rng.randint(0, 3))
    first_name, last_name = (_generate_word(rng) for _ in range(2))
    number = rng.choice(("", "", "X", "AB")) + str(
        rng.randrange(10**5, 10 ** rng.randint(6, 11))
    )
    substitutions = {
        "first": first_name,
        "last": last_name,
        "upper": last_name.upper(),
        "lower": last_name.lower(),
        "number": number,
    }
    return [
        re.sub("#", lambda _: str(rng.randrange(10)), template.format(**substitutions))
        for template in templates
    ]


def _generate_word(rng: Random) -> str:
    syllables = (
        rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )
    return "".join(syllables).capitalize()
