"""Synthetic labelled sentences for training a PII model when no real annotations are available.

All values are randomly generated, not taken from real people. PII examples are mixed with hard negatives
in the same formats, so the model has to use both format and context.
"""

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nightlag.llm.pii_candidates import iban_remainder, passes_luhn

# In a template, each placeholder expands to a random character, and {n} repeats the preceding symbol n times.
_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "%": "123456",
    "~": ascii_lowercase,
    "^": ascii_uppercase + digits,
    "&": "0123456789abcdef",
    "*": ascii_letters + digits,
}
_PHONE_TEMPLATES = "(%##) ###-####|%##-###-####|%##.###.####|0% ## ## ## ##"
_NUMBER_TEMPLATES = "%#{9}|%## ### ####|0%## #{7}|%##-####|%#{7}|0%#{9}|%### ####"
_DATE_TEMPLATES = "19##-0%-1#|1#.0%.19##|0%/2%/19##|%/%/##|200#-0%-2%"
_TOKEN_TEMPLATES = "&{32}|&{40}|&{64}|*{24}|*{32}|&{8}-&{4}-&{4}-&{4}-&{12}"
_CARD_TEMPLATES = "4###.####.####.####|4### #### #### ####|5#{15}|5###-####-####-####"

# Each entry holds the PII kind (None for a hard negative), its value templates and its possible prefixes.
_EXAMPLE_SPECS = (
    (
        "email",
        "~{6} [at] ~{7} [dot] com|~{4}.~{6}(at)~{5}.org|~{5}[AT]~{8}.de",
        "|Email: |write to |Kontakt: ",
    ),
    (
        "ip",
        "2001:db8:&{4}:&{3}:&{4}:&{4}:&{2}:&{4}|fe80::&{4}:&{4}:&{3}|2001:db8::&{4}",
        "|IP address |login from ",
    ),
    ("card", _CARD_TEMPLATES, "|card number |paid with Visa |Kreditkarte: |tarjeta "),
    ("phone", _PHONE_TEMPLATES, "|at |or "),
    (
        "phone",
        f"{_PHONE_TEMPLATES}|{_NUMBER_TEMPLATES}",
        "Phone: |call me at |Tel. |mobile |fax |Telefon: |phone number is |appelez le ",
    ),
    ("ssn", "%0#-%#-%###", "|number "),
    (
        "ssn",
        "%0#-%#-%###|%0# %# %###|%0#%#%###",
        "SSN: |SSN |social security number |taxpayer id ",
    ),
    (
        "iban",
        "DE## #### #### #### #### ##|FR#{25}|GB## ^^^^ #### #### #### ##|ES#{22}",
        "|IBAN: |transfer to |Konto ",
    ),
    ("mac", "&&:&&:&&:&&:&&:&&|&&-&&-&&-&&-&&-&&", "|MAC address |device "),
    (
        "birth_date",
        _DATE_TEMPLATES,
        "born on |DOB: |Date of birth: |geboren am |née le |fecha de nacimiento ",
    ),
    (
        "secret",
        "AKIA^{16}|ghp_*{36}|sk-*{32}|xoxb-#{11}-*{24}|AIza*{35}",
        "|use |key: ",
    ),
    (
        "secret",
        _TOKEN_TEMPLATES,
        'token = "|api_key=|secret: |Authorization: Bearer |access token |"apiKey": "',
    ),
    (
        "secret",
        "*{10}|~{7}##|&{18}|~{9}|~{5}#{4}!|&{12}",
        'password=|password: |pwd=|PASSWORD = "|Kennwort: |passwd:',
    ),
    (
        None,
        f"{_NUMBER_TEMPLATES}|%#{8}|%0# %# %###|%#{12}",
        "|about |order |invoice no. |serial |tracking |ticket |total |id ",
    ),
    (
        None,
        f"{_PHONE_TEMPLATES}|%0#-%#-%###",
        "part |SKU |order |item no. |ref. |serial number ",
    ),
    (
        None,
        "978-#-####-####-#|% ### ###|%#.###.###|19##-20##|%.#{7}|%# %# %# %# %#|%.#.##",
        "|ISBN |population |is ",
    ),
    (None, _CARD_TEMPLATES, "|order |serial |tracking "),
    (
        None,
        _DATE_TEMPLATES,
        "|on |published |updated |due |since |Date: |am |le |meeting on ",
    ),
    (None, _TOKEN_TEMPLATES, "|commit |sha256: |checksum=|md5 |build |id: |see "),
    (
        None,
        "~{22}|~{6}-~{5}-~{9}|~{4}/~{8}/~{9}|~{8}_~{7}_~{6}#|~{7}-~{8}-20##|~{34}",
        "|see |the key |file |name=",
    ),
    (
        None,
        "~{9}|~{7}##|~{6}|#{6}|~{4}.~{3}|~{5}_~{4}",
        'name=|Note: |status: |mode = "|color:|Author: |width=',
    ),
    (
        None,
        "0#:%#:%#|1#:0#:0#:##|~^## ^^^^ #### ####|EN#{14}|US## #### ####",
        "|at |time |code ",
    ),
)
_FILLER_WORDS = "the of and to in we it is was for with this that here today please und der die le la de el que".split()
_ENDINGS = ("", " ", ", ", "\n", '" ', "; ")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` sentences as text and spans (kind, start, end). Deterministic for a given seed."""
    rng = random.Random(seed)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(count)], schema)
    )


def _generate_example(rng: random.Random) -> dict:
    kind, templates, prefixes = rng.choices(
        _EXAMPLE_SPECS, [1 if kind else 2 for kind, *_ in _EXAMPLE_SPECS]
    )[0]
    value = _fill_template(rng.choice(templates.split("|")), kind, rng)
    before = " ".join(
        [
            *rng.choices(_FILLER_WORDS, k=rng.randrange(6)),
            rng.choice(prefixes.split("|")),
        ]
    )
    after = rng.choice(_ENDINGS)
    if after:
        after += " ".join(rng.choices(_FILLER_WORDS, k=rng.randrange(6)))
    if kind is None and rng.random() < 0.1:
        after = rng.choice((" USD", " people", " km", " views"))
    spans = [(kind, len(before), len(before) + len(value))] if kind else []
    return {"text": before + value + after, "spans": spans}


def _fill_template(template: str, kind: str | None, rng: random.Random) -> str:
    """Fill a template randomly. Cards and IBANs get valid check digits; card-like negatives get an invalid one."""
    expanded = re.sub(r"(.)\{(\d+)\}", lambda match: match[1] * int(match[2]), template)
    value = "".join(
        rng.choice(_PLACEHOLDER_ALPHABETS.get(symbol, symbol)) for symbol in expanded
    )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{value[4:]}'):02}{value[4:]}"
    if template in _CARD_TEMPLATES.split("|"):
        numbers = (value[:-1] + digit for digit in digits)
        return next(
            number
            for number in numbers
            if passes_luhn(re.sub(r"\D", "", number)) == (kind == "card")
        )
    return value
