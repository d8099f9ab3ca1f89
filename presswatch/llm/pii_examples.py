"""Synthetic training data for the PII tagger, for use when no hand-labelled dataset is available.

All values are generated by randomly filling templates. The tagger uses only word shapes and cue words, so the actual
letters in names and filler words do not matter.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Template syntax: # is a digit and <a|b> a choice. {w}, {W} and {U} are a lower-case, capitalised and upper-case word,
# {n} is a number up to 255, and {x} and {X} are random keys. Square brackets delimit the PII span.
PII_TEMPLATES = {
    "email": (
        "[<{w}|{W}|{w}.{w}|{w}_{w}|{w}{n}|{w}.{n}|{w}-{w}>@<{w}|{w}{n}.{w}|{w}.{w}>.{w}]",
        "[{U}<|.{n}|.{U}>@{U}<|{n}.{U}>.{U}]",
    ),
    "ip": ("[{n}.{n}.{n}.{n}]",),
    "card": (
        "[################]",
        "[<#### #### #### ####|####-####-####-####|#### ###### #####>]",
    ),
    "phone": (
        "[<+# |+## ||>(###) ###-####]",
        "[<###-###-####|###.###.####|+#-###-###-####>]",
        "[+## <### #######|## #### ####|# ## ## ## ##|#########>]",
        "<phone|Tel|call|mobile|Fax><:|> [<### ### ####|#### ######|###-####|##########>]",
    ),
    "national_id": ("<SSN: |ssn ||>[###-##-####]", "<passport|SSN><:|> [#########]"),
    "name": (
        "<Mr|Mrs|Ms|Dr|Prof|Herr|Mme><.|> [{W}<| {W}| {W}>]",
        "<name is|Name:|named|signed|contact|Patient:|customer> [{W} {W}]",
    ),
    "address": ("[<#|##|###|####> {W}<| {W}> <Street|Road|Avenue|Lane|Drive>]",),
}
NON_PII_TEMPLATES = (
    "<{n}|####|#####|######|#,###|###,###|#,###,###|##.##|{n}%|$##.##|{n}-{n}|####-####|({n})|(####)|+{n}|-{n}>",
    "<####-##-##|##.##.####|##/##/####|##:##|##:##:##|## {W} ####|{W} ##, ####|{n} {n} {n}|{n} {W}|{n}, {n}>",
    "<version |Version |v|release |{U} |{U}-{U} |{W} |><#|#.#|#.#.#|#.##.#>",
    "<version|Version|build> #.#.#.<#|####>",
    "<order|Invoice|ISBN> <#########|##########|#############|###-#-##-######-#>",
    '<{w}={x}|{w} = "{x}"|{x}|{X}|{X}|{U}{X}|{U} = "{X}">',
    "<{w}{n}|{w}_{w}|{w}.{w}|@{w}|{w}-{w}|{w}://{w}.{w}.{w}/{w}|{W}.{w}|{w},{w}>",
    "<A B C D E F G H I J K L|{W} {W} {W} {W} {W} {W} {W} {W} {W} {W}|{w}.{w} {w}.{w} {w}.{w} {w}.{w} {w}.{w}>",
    "<{W} {W}|{W} {W} {W}|{U} {W} {W}|{W}, {W}|{W}: {W} {W}|({w} {w})>",
    "<name|contact|customer|call|phone|street|road|drive|miss|signed|order|Name|Contact|Street><|,|. {W}> {w}",
)
FILLER_STYLES = (
    *["<{w}|{w}|{w}|{w}|{w}|{w},|{w}. {W}|{W}|{w}. {W}. {W}>"] * 5,
    "<{U}|{U},|{U}.><|!|!!>",
    "<{w}|{W}|{w}.><;|?| *|**|%|%%%| -| />",
    "{W}<||.|,>",
)


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        return "".join(
            rng.choices(string.ascii_lowercase, k=rng.choice((1, 3, 4, 5, 6, 7, 8, 9)))
        )

    generators = {
        "#": lambda: rng.choice(string.digits),
        "{w}": generate_word,
        "{W}": lambda: generate_word().capitalize(),
        "{U}": lambda: generate_word().upper(),
        "{n}": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "{x}": lambda: rng.randbytes(rng.randint(4, 20)).hex(),
        "{X}": lambda: "".join(
            rng.choices(
                string.digits + string.ascii_uppercase[: rng.choice((6, 26))], k=24
            )
        ),
    }
    resolved_template = re.sub(
        "<(.*?)>", lambda match: rng.choice(match[1].split("|")), template
    )
    return re.sub(r"#|\{\w\}", lambda match: generators[match[0]](), resolved_template)


def _generate_annotated_line(rng: random.Random) -> dict:
    style = rng.choice(FILLER_STYLES)
    text = ""
    spans = []
    for index in range(2):
        text += "".join(
            f"{_fill_template(style, rng)} " for _ in range(rng.randint(index, 3))
        )
        if rng.random() < 0.5:
            kind = rng.choice(list(PII_TEMPLATES))
            prefix, value = (
                _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
                .rstrip("]")
                .split("[")
            )
            spans.append(
                {
                    "kind": kind,
                    "start": len(text + prefix),
                    "end": len(text + prefix + value),
                }
            )
            text += prefix + value
        else:
            text += _fill_template(rng.choice(NON_PII_TEMPLATES), rng)
        text += _fill_template("<|||||,|.|!!|**> ", rng)
    return {
        "text": (
            text
            + " ".join(_fill_template(style, rng) for _ in range(rng.randint(0, 2)))
        ).rstrip(),
        "spans": spans,
    }


def generate_annotated_examples(
    spark: SparkSession, n_lines: int = 2500, seed: int = 0
) -> DataFrame:
    """Generate lines of `text` with PII `spans`, mixed with hard negatives such as dates, prices and versions."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_annotated_line(rng) for _ in range(n_lines)])
    )
