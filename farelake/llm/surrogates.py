"""Personal data in texts replaced by made-up values of the same type and form.

Persons are known by a title before their name, and then by their full, family or given name anywhere in the
same text. Names that have no title in a text stay, as do names in small letters.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Iterator
from copy import copy

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import packed, written

TITLES = r"(?:(?:Mr|Mrs|Ms|Miss|Sir|Madam|Herr|Frau|M|Mme|Mlle|Sr|Sra|Srta|Dr|Prof|Г-н|Г-жа)\.?\x20)+"

#: What is detected: e-mail addresses, network addresses, phone and card numbers, and names after a title.
PATTERN = re.compile(rf"""
    (?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
  | (?P<ip>(?<![\d.])(?:\d{{1,3}}\.){{3}}\d{{1,3}}(?!\.?\d))
  | (?P<card>(?<![\w.])(?!00[1-9](?:[\x20-]?\d){{10,12}}(?![\x20-]?\d))\d(?:[\x20-]?\d){{12,18}}(?!\w))
  | (?P<phone>(?<![\w.+])(?:
        (?:\+?1[\x20.-]?)?\(?\d{{3}}\)?[\x20.-]\d{{3}}[\x20.-]\d{{4}}
      | (?:\+|00(?=[1-9]))\d{{1,15}}(?:[\x20.-]\d(?=[\x20.-]\d\d))?(?:\x20?\(\d{{1,5}}\)[\x20.-]?\d{{2,12}})?(?:[\x20./-]\d{{2,12}}){{0,5}}
      | \(?\d{{2,6}}\)?(?:[\x20/-]\d{{2,8}}){{1,4}}
      | \(?\d{{2,4}}\)?(?:[\x20.-]\d{{2,4}}){{1,4}}
      | \(\d{{2,5}}\)\d{{5,8}}
      | \d{{10,12}}(?!\w))(?![\w.]*\d))
  | (?P<person>(?<!\w){TITLES}[^\W\d_a-zà-ÿа-я][\w'’-]+(?:(?<!['’]s)\x20[^\W\d_a-zà-ÿа-я][\w'’-]+){{0,3}})
""", re.VERBOSE)
#: A text without any of these has nothing to detect.
HINT = re.compile(rf"@|\d[\d .()-]{{5}}|{TITLES}")
#: Grouped digits that are no phone number: dates, and spans of years.
DATES = re.compile(r"\d{4}([.-])\d\d\1\d\d|\d\d([ .-])\d\d\2\d{4}|(?:1\d|20)\d\d[ -](?:1\d|20)\d\d"
                   r"|(?:19|20)\d\d(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])(?:[01]\d|2[0-3])[0-5]\d")
FEWEST_PHONE_DIGITS = 7
#: With a group of five digits or more and neither a country's code nor a leading 0, a phone number has so many digits.
LONG_GROUP, FULL_NUMBER = re.compile(r"\d{5}"), range(10, 13)
#: A country's code after + or 00.
COUNTRY = re.compile(r"(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")

#: A titled name: the title, the name, and the ending of its genitive.
TITLED = re.compile(rf"({TITLES})(.+?)(['’]s?)?")
WORD = re.compile(r"(?<!\w)[^\W\d_]\w*")

WOMEN = {"Mrs", "Ms", "Miss", "Madam", "Frau", "Mme", "Mlle", "Sra", "Srta", "Г-жа"}
#: Common given names by script and gender, for surrogate persons.
GIVEN = {("LATIN", "+"): "Anna Clara Elena Emma Eva Julia Laura Lena Lucia Maria Marta Nina Nora Paula Sara Sofia".split(),
         ("LATIN", "-"): "Adam Bruno Daniel David Felix Hugo Ivan Jonas Leon Lucas Marco Martin Oscar Paul Robert Simon".split(),
         ("CYRILLIC", "+"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
         ("CYRILLIC", "-"): "Антон Борис Иван Максим Олег Павел Роман Юрий".split()}
#: Consonants, vowels and last letters of made-up names.
SOUNDS = {"LATIN": ("bdfgklmnprstv", "aeiou", "lnrst"), "CYRILLIC": ("бвгдзклмнпрст", "аеиоу", "йкнрт"),
          "GREEK": ("βγδζκλμνπρστφ", "αεηιου", "ςν")}
#: After so many draws that were all taken, a surrogate gets longer, so that values never run out.
DRAWS_PER_LENGTH = 6


class Entity:
    """A detected value: its type, the form it has here, and the value itself without that form."""

    def __init__(self, match: re.Match):
        self.kind, self.shown = match.lastgroup, match[0]
        if self.kind == "person":
            self.title, self.name, self.ending = TITLED.fullmatch(self.shown).groups("")
            self.part = "full" if " " in self.name else "family"
            self.value = self.name.split()[-1].casefold()
            # given names stand apart, so that two persons of one family stay two
            woman = any(t.rstrip(".") in WOMEN for t in self.title.split())
            self.given = self.name.split()[0].casefold() + ("+" if woman else "-") if self.part == "full" else None
        elif self.kind == "email":
            self.value = self.shown.casefold()
        elif self.kind == "ip":
            self.value = ".".join(str(int(x)) for x in self.shown.split("."))
        elif self.kind == "card":
            self.value = re.sub(r"\D", "", self.shown)
        else:  # a phone number is the same with and without its country's code and the 0 before its area
            compact = re.sub(r"[^\d+]", "", self.shown)
            self.value = COUNTRY.sub("", compact, count=1) if COUNTRY.match(compact) else compact
            self.value = self.value.removeprefix("0")[-10:]

    def without_title(self, part: str, name: str) -> Entity:
        """The same person, named without a title: by the full, the family or the given name."""
        other = copy(self)
        other.shown = other.name = name
        other.part, other.title, other.ending = part, "", ""
        return other

    def values(self) -> list[tuple[str, str]]:
        """(kind, value) of all that needs a surrogate of its own."""
        return [(self.kind, self.value)] + ([("given", self.given)] if getattr(self, "given", None) else [])

    def is_personal(self) -> bool:
        """False for dates and for digits that are too few for a phone number."""
        if self.kind != "phone" or self.shown.startswith(("+", "00")):
            return self.kind != "phone" or sum(map(str.isdigit, self.shown)) >= FEWEST_PHONE_DIGITS
        digits = re.sub(r"\D", "", self.shown)
        if DATES.fullmatch(self.shown) or len(digits) < FEWEST_PHONE_DIGITS:
            return False
        if self.shown[0] in "0(" or not LONG_GROUP.search(self.shown):
            return True
        return len(digits) in FULL_NUMBER and not (len(digits) == 10 and digits[0] == "1")  # those are seconds since 1970


def mentions(text: str) -> list[tuple[int, int, Entity]]:
    """(start, end, entity) of all personal data in a text, in order.

    Where two titled persons share a name, the name alone means the first of them.
    """
    matches = [(*m.span(), Entity(m)) for m in PATTERN.finditer(text)]
    found = [m for m in matches if m[2].is_personal()]
    names: dict[str, tuple[str, Entity]] = {}
    persons = [e for *_, e in found if e.kind == "person"]
    for part in ("full", "family", "given"):
        for e in persons:
            if part == "family" or e.part == "full":
                words = e.name.split()
                name = {"full": e.name, "family": words[-1], "given": words[0]}[part]
                names.setdefault(name.lower(), (part, e))
    if not names:
        return found
    by_word: dict[str, list[str]] = {}
    for name in sorted(names, key=len, reverse=True):
        by_word.setdefault(WORD.match(name)[0], []).append(name)
    at = 0
    for start, end, _ in [*matches, (len(text), len(text), None)]:
        for m in WORD.finditer(text, at, start):
            if m.start() < at or not m[0][0].isupper():
                continue
            for name in by_word.get(m[0].lower(), ()):
                at = m.start() + len(name)
                if text[m.start():at].lower() == name and not re.match(r"\w", text[at:at + 1]):
                    part, person = names[name]
                    found.append((m.start(), at, person.without_title(part, text[m.start():at])))
                    break
                at = m.start()
        at = end
    return sorted(found, key=lambda f: f[0])


def _stream(key: bytes, kind: str, value: str, attempt: int) -> Iterator[int]:
    """Endless numbers that depend on the key, the entity and the attempt."""
    for block in range(1 << 30):
        yield from hmac.new(key, f"{kind}|{value}|{attempt}|{block}".encode(), hashlib.sha256).digest()


def script_of(name: str) -> str:
    """The script of a name's first letter, e.g. LATIN, GREEK or CJK."""
    return unicodedata.name(next(filter(str.isalpha, name), "a"), "LATIN").split()[0]


def _name(draw: Iterator[int], kind: str, value: str, longer: int) -> str:
    """A family or given name in the script of `value`; common given names first, made-up ones when they are taken."""
    script = script_of(value)
    if kind == "given" and not longer and (script, value[-1]) in GIVEN:
        names = GIVEN[script, value[-1]]
        return names[next(draw) % len(names)]
    if script in SOUNDS:
        consonants, vowels, last = SOUNDS[script]
        end = vowels[0] if kind == "given" and value[-1] == "+" else last
        return "".join(s[next(draw) % len(s)] for s in (consonants, vowels) * (3 + longer) + (end,)).capitalize()
    # other scripts: letters that lie near the name's own
    own = [c for c in value if c.isalpha()]
    near = [c for c in map(chr, range(ord(own[0]) & ~0xFF, (ord(own[0]) & ~0xFF) + 0x100)) if c.isalpha() and script_of(c) == script]
    return "".join(near[next(draw) % len(near)] for _ in range(len(own) + longer))


def canonical_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The made-up value for an entity. One value has one surrogate, whatever form it is shown in."""
    draw, longer = _stream(key, kind, value, attempt), attempt // DRAWS_PER_LENGTH
    if kind in ("person", "given"):
        return _name(draw, kind, value, longer)
    if kind == "ip":
        return ".".join(str(1 + next(draw) % 254) for _ in range(4))
    if kind == "email":
        return "".join(chr(97 + next(draw) % 26) if c.isalpha() else str(next(draw) % 10) if c.isdigit() else c
                       for c in value.rpartition("@")[0]) + f".{next(draw):02x}{next(draw):02x}{next(draw):02x}@example.org"
    digits = [str(next(draw) % 10) for _ in range(len(value) + longer)]
    if kind == "phone":
        digits[0] = str(2 + next(draw) % 8)
    if kind == "card":  # the last digit makes the checksum right
        digits[0] = value[0]
        double = [int(d) * (2 if (len(digits) - i) % 2 == 0 else 1) for i, d in enumerate(digits[:-1])]
        digits[-1] = str(-sum(x - 9 if x > 9 else x for x in double) % 10)
    return "".join(digits)


def shown_like(entity: Entity, surrogate: str) -> str:
    """The surrogate in the form of the original: its signs, its title, the parts and capitals of its name.

    That of a person is the given name, if known, and the family name.
    """
    if entity.kind == "person":
        *given, family = surrogate.split()
        name = {"full": surrogate, "family": family, "given": " ".join(given)}[entity.part]
        return entity.title + (name.upper() if entity.name.split()[-1].isupper() else name) + entity.ending
    if entity.kind in ("phone", "card"):
        own = re.sub(r"\D", "", entity.shown)
        digits = iter(own[:len(own) - len(entity.value)] + surrogate)  # a country's code stays
        return "".join(next(digits) if c.isdigit() else c for c in entity.shown) + "".join(digits)
    return surrogate


def entities(docs: DataFrame) -> DataFrame:
    """(kind, value, doc_id) of the detected entities, once for each document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {(*value, doc_id) for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"])
                    if text and HINT.search(text) for *_, e in mentions(text) for value in e.values()}
            table = pd.DataFrame(list(rows), columns=["kind", "value", "doc_id"])
            yield table.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(run, "kind string, value string, doc_id long")


def attempts(found: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, attempt) of the entities whose first surrogate is taken; all others use attempt 0.

    A surrogate is taken if another entity has it or if it is itself a value in the texts. Of several entities with one surrogate the smallest keeps
    it, the others draw again, until all are distinct.
    """
    @F.pandas_udf("string")
    def surrogate(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([canonical_surrogate(key, *e).casefold() for e in zip(kind, value, attempt)], dtype=object)

    real = written(found.select("kind", "value").distinct(), "surrogate-entities")
    shown = F.when(F.col("kind") == "given", F.regexp_replace("value", "[+-]$", "")).otherwise(F.col("value"))
    own = real.select("kind", shown.alias("new"), F.lit(None).cast("string").alias("owner")).distinct()
    now = written(real.withColumn("attempt", F.lit(0)).withColumn("new", surrogate("kind", "value", "attempt")), "surrogates")
    while True:
        first = now.groupBy("kind", "new").agg(F.min(F.struct(-F.col("attempt"), "value")).alias("owner"), F.count("*").alias("n"))
        taken = first.filter("n > 1").select("kind", "new", F.col("owner.value").alias("owner"))
        clash = written(now.join(taken.unionByName(own), ["kind", "new"]).filter("owner is null or value <> owner")
                        .select("kind", "value").distinct(), "surrogate-clashes")
        if clash.isEmpty():
            return now.filter("attempt > 0").select("kind", "value", "attempt")
        again = clash.withColumn("clash", F.lit(1))
        step = F.col("attempt") + F.coalesce("clash", F.lit(0))
        now = written(now.join(again, ["kind", "value"], "left").select("kind", "value", step.alias("attempt"))
                      .withColumn("new", surrogate("kind", "value", "attempt")), "surrogates")


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """The rows of `docs` with surrogates in their texts, and `replaced`, how many there are.

    An entity gets the same surrogate wherever and however it is written, and different entities get
    different ones. Surrogates depend on `key` and keep type, length and form; persons keep title,
    gender, script and capitals. Only where all values of a length are taken does one get longer. Dates stay,
    as do null and empty texts. A column named `replaced` is overwritten.
    """
    found = written(entities(docs), "surrogate-found")
    again = written(found.join(attempts(found, key), ["kind", "value"]).groupBy("doc_id")
             .agg(F.map_from_entries(F.collect_set(F.struct(F.concat_ws("|", "kind", "value"), "attempt"))).alias("again"))
             .withColumnRenamed("doc_id", "again_id"), "surrogate-again")

    @F.pandas_udf("text string, replaced int")
    def rewrite(texts: pd.Series, again: pd.Series) -> pd.DataFrame:
        out, counts = [], []
        for text, tried in zip(texts, again):
            n = 0
            if text and HINT.search(text):
                tried = dict(tried) if tried is not None else {}
                parts, at = [], 0
                for start, end, e in mentions(text):
                    new = [canonical_surrogate(key, *v, tried.get("|".join(v), 0)) for v in reversed(e.values())]
                    parts += [text[at:start], shown_like(e, " ".join(new))]
                    at, n = end, n + 1
                text = "".join(parts) + text[at:]
            out.append(text), counts.append(n)
        return pd.DataFrame({"text": out, "replaced": counts})

    rows = packed(docs, "doc_id", "text").join(again, F.col("doc_id").eqNullSafe(F.col("again_id")), "left")
    done = rows.withColumn("new", rewrite("text", "again"))
    columns = [F.col("new.text").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "replaced"]
    return done.select(*columns, F.col("new.replaced").alias("replaced"))
