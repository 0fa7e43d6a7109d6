"""Replace personal data and secrets by surrogates of the same kind and form.

Found are e-mail addresses, phone, card, social security and valid IBAN account
numbers, IP addresses, access tokens, passwords after ``password=`` and the like,
and names after a form of address. A surrogate is derived from the value with a
secret key, so a value gets the same one in every document (also when written with
other capitals or separators), and keeps the form: letters stay letters, digits
digits, valid checksums stay valid. A name keeps its script. Once found, it is
replaced everywhere in the document. Whether it is a given name, and of which
gender, is judged from the forms of address in all documents.

Phone numbers are told by a plus sign, a leading zero, or the usual grouping of
American, French, Spanish, German and Russian ones, and by their number of digits.
Nine digits in one go may be anything, so they stay.

No two values of a kind may share a surrogate, and no surrogate may be a value
that occurs in the corpus. All distinct values are checked for that, and those
that clash get the next surrogate until none does.

A null text stays null. Every document row gives one row.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.tables import read_table, stored, unused_name

#: Only for trials; whoever knows the key can test guesses against the surrogates.
TRIAL_KEY = "trial"

_KINDS = re.compile(r"""
    (?P<email>(?<![\w.%+-])[\w.%+-]++@(?:[\w-]+\.)+[A-Za-z]{2,})
  | (?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))
  | (?P<ip6>(?<![\w:.])(?=[0-9a-fA-F:]*\d)(?:[0-9a-fA-F]{0,4}:){2,7}(?:\d{1,3}(?:\.\d{1,3}){3}|[0-9a-fA-F]{0,4})(?![\w:]|\.\d))
  | (?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
  | (?P<phone>(?<![\w.])(?:
        (?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3}[ .-]\d{4}  # +1 (415) 555-0123
      | \+\d(?:[ ./()-]{0,3}\d){7,14}                                          # +49 30 12345678
      | 00[1-9](?:[ ./()-]{0,3}\d){7,12}(?![ -]\d)                             # 0049 30 12345678
      | 0[1-9](?:[ .-]\d\d){4}(?![ -]\d{3})                                    # 06 12 34 56 78
      | (?:[78][ -]?)?\(?\d{3}\)?[ -]?\d{3}[ -]\d\d[ -]\d\d(?![ -]\d)          # 8 (495) 123-45-67
      | [6-9]\d\d(?:[ -]\d{3}){2}(?![ -]\d)                                    # 612 345 678
      | [6-9]\d\d(?:[ -]\d\d){3}(?![ -]\d)                                     # 612 34 56 78
      | [89]\d[ -]\d{3}[ -]\d\d[ -]\d\d(?![ -]\d)                              # 91 123 45 67
    )(?!\w))
  | (?P<card>(?<![\w-])(?:\d[ -]?){12,18}\d(?![\w-]))
  | (?P<phone_>(?<![\w.,-])(?!\d\d[./-]\d\d?[./-](?:19|20)\d\d(?!\d))(?:       # not a date
        \(0\d{1,4}\)(?:[ ./-]{0,3}\d){5,9}                                     # (030) 123456
      | 0[1-9](?:[ ./-]{0,3}\d){7,10}                                          # 030 12345678, 0171/1234567
    )(?!\w))
  | (?P<iban>(?<!\w)[A-Z]{2}\d\d(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?(?!\w))
  | (?<![^\W_])(?i:password|passwort|passwd|pwd)["']?(?:=["']?|\ ?[:=]\ ?["']?(?=[^\s"',;]*\d))(?P<secret>[^\s"',;&<>(){}\[\]$]{4,}+)(?![(\[])
  | (?P<token>(?<!\w)(?:eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]*|AKIA[0-9A-Z]{16}|gh[pousr]_\w{36}|sk-[\w-]{20,}|[0-9a-fA-F]{32,128})(?!\w))
""", re.X)
_HAS_VALUES = re.compile(r"[0-9@]|sk-|eyJ|(?i:passw|pwd)")
#: Names start with a capital, where the script has them; vowel signs belong to the word.
_REST = r"[\w\u0300-\u036f\u064b-\u0652\u0900-\u0963\u0e31-\u0e4e'-]+"
_NAME = rf"[^\W\d_a-zß-öø-ÿа-џά-ώ]{_REST}"
_WORD = re.compile(rf"[^\W\d_]{_REST}")
#: Scripts without spaces between words, as Unicode names them.
_UNSPACED = {"cjk", "hiragana", "katakana", "thai", "lao", "khmer", "myanmar"}
#: Forms of address: of men, of women, of either.
#: An M. after a number or a capital, or before a word that opens English sentences, ends a sentence.
_ADDRESS = re.compile(r"\b(?:(?P<m>Mr|Herr|Señor|Sr|Monsieur|(?<![\dA-Z] )M(?=\. (?!(?:The|This|That|These|Then|There|It|In|He|She|We|You|And|But|If|A|As|At|On|For|When)\b))|Господин|[Κκ]ύριος)"
                      r"|(?P<f>Mrs|Ms|Miss|Frau|Señora|Señorita|Sra|Srta|Madame|Mademoiselle|Mme|Mlle|Госпожа|[Κκ]υρία)|Dr|Prof)\.? "
                      rf"(?P<names>{_NAME}(?: {_NAME})?)")

#: Given names by script and gender.
_GIVEN = {
    "latin-m": ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leon", "Martin", "Oscar", "Paul", "Simon", "Tom", "Victor"],
    "latin-f": ["Alice", "Bella", "Clara", "Diana", "Emma", "Flora", "Helen", "Irene", "Julia", "Laura", "Maria", "Nora", "Olivia", "Paula", "Sarah", "Vera"],
    "latin-": ["Alex", "Charlie", "Robin", "Sascha", "Kim", "Jordan", "Sam", "Toni"],
    "cyrillic-m": ["Антон", "Борис", "Виктор", "Глеб", "Иван", "Лев", "Максим", "Павел"],
    "cyrillic-f": ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"],
    "cyrillic-": ["Саша", "Женя", "Валя", "Шура"],
    "greek-m": ["Ανδρέας", "Γιάννης", "Γιώργος", "Δημήτρης", "Κώστας", "Νίκος", "Παύλος", "Πέτρος"],
    "greek-f": ["Άννα", "Βασιλική", "Δήμητρα", "Ειρήνη", "Ελένη", "Κατερίνα", "Μαρία", "Σοφία"],
    "greek-": ["Αλέξ", "Ντάνι", "Ρόμπι", "Σάσα"],
    "arabic-m": ["أحمد", "حسن", "خالد", "سعيد", "علي", "عمر", "محمد", "يوسف"],
    "arabic-f": ["زينب", "سارة", "عائشة", "فاطمة", "ليلى", "مريم", "منى", "هند"],
    "arabic-": ["إحسان", "رجاء", "صباح", "نور"],
}
#: Syllables of invented surnames; Chinese names start with a family name.
_SYLLABLES = {
    "latin": ["bar", "den", "fel", "gor", "hal", "kem", "lin", "mor", "nel", "pol", "ros", "sten", "tal", "ver", "wick", "zan"],
    "cyrillic": ["бар", "вен", "гор", "дол", "кар", "лин", "мор", "нев", "пол", "рос", "сен", "тал", "фед", "хар", "чер", "шан"],
    "greek": ["βασ", "γερ", "δημ", "ζαχ", "θεο", "καρ", "κων", "λαμ", "μαν", "μιχ", "νικ", "παπ", "πετ", "ραλ", "σαρ", "στεφ"],
    "arabic": ["بد", "بر", "جب", "حد", "دن", "رش", "زه", "سل", "شم", "طل", "فر", "قس", "كر", "مر", "نم", "وس"],
    "cjk": ["伟", "芳", "娜", "敏", "静", "丽", "强", "磊", "军", "洋", "勇", "艳", "杰", "涛", "明", "超"],
}


_FAMILY = {"cjk": ["王", "李", "张", "刘", "陈", "杨", "赵", "黄", "周", "吴", "徐", "孙", "胡", "朱", "高", "林"]}


def _script(letter: str) -> str:
    return unicodedata.name(letter, "unknown").split()[0].split("-")[0].lower()


@cache
def _alphabet(letter: str) -> list[str]:
    """Letters of a script that are near this one in Unicode, in lower case."""
    start = ord(letter) // 128 * 128
    return [c for c in map(chr, range(start, start + 128)) if c.isalpha() and c == c.lower() and _script(c) == _script(letter)] or [letter]


def _stream(key: str, kind: str, value: str, attempt: int) -> Iterator[int]:
    """Endless numbers that only the key's holder can derive from the value."""
    block = 0
    while True:
        yield from blake2b(f"{kind}\0{attempt}\0{block}\0{value}".encode("utf-8", "surrogatepass"), key=key.encode()[:64]).digest()
        block += 1


def _checksum(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _iban_checksum(value: str) -> int:
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97


def _iban_length(text: str) -> int:
    """Length of the valid account number that the text starts with; words in capitals may follow it."""
    ends = [m.start() for m in re.finditer(r" |$", text)]
    return next((e for e in reversed(ends) if len(value := text[:e].replace(" ", "")) >= 15 and _iban_checksum(value) == 1), 0)


def canonical(kind: str, text: str) -> str:
    """What all ways to write a value have in common."""
    if kind in ("phone", "card", "ssn"):
        return "".join(c for c in text if c.isdecimal())
    if kind == "ip6":
        return IPv6Address(text).exploded
    if kind == "iban":
        return text.replace(" ", "")
    return text.lower() if kind not in ("token", "secret") else text


def _is_name(kind: str) -> bool:
    return kind == "surname" or kind.startswith("given")


def surrogate(key: str, kind: str, value: str, attempt: int = 0) -> str:
    """The canonical surrogate of a canonical value."""
    numbers = _stream(key, kind, value, attempt)
    if kind == "ip":
        return ".".join(str(1 + next(numbers) % 254) for _ in range(4))
    if kind == "ip6":
        # Groups of zeros stay, so that short addresses are short; those that still clash get all groups.
        return ":".join(g if g == "0000" and attempt < 8 else f"{4096 + (next(numbers) * 256 + next(numbers)) % 61440:x}" for g in value.split(":"))
    if _is_name(kind):
        script = _script(value[0])
        if names := _GIVEN.get(f"{script}-{kind[6:]}") if kind != "surname" else None:
            # Values that still clash get double names, then longer ones, so few attempts do for any number of them.
            return "-".join(names[next(numbers) % len(names)] for _ in range(1 + attempt // 2)).lower()
        if syllables := _SYLLABLES.get(script):
            parts = [_FAMILY.get(script, syllables)] + [syllables] * (2 + attempt // 8)
            return "".join(part[next(numbers) % len(part)] for part in parts)
        letters = [_alphabet(c) if c.isalpha() else [c] for c in value + value[0] * (attempt // 4)]
        return "".join(some[next(numbers) % len(some)] for some in letters)
    if kind == "iban":
        rest = "".join(str(next(numbers) % 10) if c.isdecimal() else chr(65 + next(numbers) % 26) for c in value[4:])
        return f"{value[:2]}{98 - _iban_checksum(f'{value[:2]}00{rest}'):02}{rest}"
    fixed = value.rfind(".") if kind == "email" else len(value)
    only_hex = kind == "token" and re.fullmatch("[0-9a-fA-F]+", value)
    out = "".join(c if i >= fixed or not c.isalnum() else str(next(numbers) % 10) if c.isdecimal() else
                  chr((65 if c.isupper() else 97) + next(numbers) % (6 if only_hex else 26)) for i, c in enumerate(value))
    if kind == "card" and _checksum(value) == 0:
        out = next(out[:-1] + d for d in "0123456789" if _checksum(out[:-1] + d) == 0)
    # Short addresses and passwords of one form can all be taken: then they grow.
    return "".join(chr(97 + next(numbers) % 26) for _ in range(attempt // 4)) + out if kind in ("email", "secret") else out


def _written(original: str, kind: str, new: str) -> str:
    """The canonical surrogate, written the way the original is."""
    if kind in ("phone", "card", "ssn", "iban"):
        characters = iter(new)
        return "".join(next(characters) if c.isalnum() and (kind == "iban" or c.isdecimal()) else c for c in original)
    if kind == "ip6":
        address = IPv6Address(new).compressed if "::" in original else new
        return address.upper() if original.isupper() else address
    if kind == "email":
        more = max(0, len(new) - len(original))
        return (new[:more].upper() if original.isupper() else new[:more]) + "".join(n.upper() if c.isupper() else n for c, n in zip(original, new[more:]))
    if _is_name(kind):
        return new.upper() if original.isupper() and len(original) > 1 else new.title()
    return new


def _end(kind: str, text: str) -> int:
    """Length of the value that the text holds, 0 if it only looks like one, as times of day do."""
    if kind == "iban":
        return _iban_length(text)
    if kind != "ip6":
        return len(text)
    try:
        return len(text) if IPv6Address(text) else 0
    except ValueError:
        return 0


def _found_values(text: str) -> Iterator[tuple[int, int, str]]:
    at = 0
    while m := _KINDS.search(text, at):
        start, kind = m.start(m.lastgroup), m.lastgroup.rstrip("_")
        length = _end(kind, m[m.lastgroup])
        if length:
            yield start, start + length, kind
        at = start + max(length, 1)


def found(text: str | None) -> list[tuple[int, int, str]]:
    """Start, end and kind of every value in a text."""
    if not text:
        return []
    spans = []
    if _HAS_VALUES.search(text):
        spans = list(_found_values(text))
    names: dict[str, str] = {}
    for m in _ADDRESS.finditer(text):
        *given, surname = m["names"].split(" ")
        names.setdefault(surname, "surname")
        for name in given:
            if names.get(name, "surname") == "surname":
                names[name] = "given-" + ("m" if m["m"] else "f" if m["f"] else "")
    if names:
        taken = {i for a, b, _ in spans for i in range(a, b)}
        unspaced = sorted((n for n in names if _script(n[0]) in _UNSPACED), key=len, reverse=True)
        mentions = [m for m in _WORD.finditer(text) if m[0] not in unspaced]
        if unspaced:
            mentions += re.finditer("|".join(map(re.escape, unspaced)), text)
        spans += [(*m.span(), names[m[0]]) for m in mentions if m[0] in names and m.start() not in taken]
    return sorted(spans)


def replaced(text: str | None, key: str, settled: dict[tuple[str, str], tuple[str, int]]) -> tuple[str | None, int]:
    """The text with surrogates, and their number; ``settled`` has the kind and attempt of values that differ from the text's own."""
    out, at, spans = [], 0, found(text)
    for start, end, kind in spans:
        value = canonical(kind, text[start:end])
        kind, attempt = settled.get((kind, value), (kind, 0))
        out += [text[at:start], _written(text[start:end], kind, surrogate(key, kind, value, attempt))]
        at = end
    return ("".join([*out, text[at:]]) if spans else text), len(spans)


_VALUES = T.ArrayType(T.StructType().add("kind", T.StringType()).add("value", T.StringType()))


@F.arrow_udf(_VALUES)
def _values(texts: pa.Array) -> pa.Array:
    """Distinct values of each text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
    return pa.array([[{"kind": k, "value": v} for k, v in sorted({(k, canonical(k, t[a:b])) for a, b, k in found(t)})]
                     for t in texts.to_pylist()], kind)


def name_kinds(values: DataFrame) -> DataFrame:
    """``kind, value, settled``: a name gets one kind, by all forms of address that it occurs with."""
    def ever(condition: Column) -> Column:
        return F.max(condition).over(Window.partitionBy("value"))

    kind = F.col("kind")
    given, male, female = ever(kind.startswith("given")), ever(kind == "given-m"), ever(kind == "given-f")
    return values.withColumn("settled", F.when(~(kind.startswith("given") | (kind == "surname")) | ~given, kind)
                             .when(male & ~female, "given-m").when(female & ~male, "given-f").otherwise("given-"))


def attempts_needed(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, attempt) for all distinct values, such that no surrogate clashes.

    A surrogate goes to the value that reached it with the fewest attempts, then
    to the lowest; others, and those that hit on a real value, try again.
    """
    @F.arrow_udf(T.StringType())
    def new(kinds: pa.Array, found_: pa.Array, attempts: pa.Array) -> pa.Array:
        return pa.array([surrogate(key, k, v, n) for k, v, n in zip(*(c.to_pylist() for c in (kinds, found_, attempts)))], pa.string())

    # All names are of one group, so that no given name becomes another's surname.
    group = F.when(F.col("kind").startswith("given") | (F.col("kind") == "surname"), "name").otherwise(F.col("kind"))
    real = values.select(group.alias("real_group"), F.col("value").alias("real_value"))
    first = F.row_number().over(Window.partitionBy(group, "new").orderBy("attempt", "value")) == 1
    tried = values.withColumn("attempt", F.lit(0))
    while True:
        tried = stored(tried.withColumn("new", new("kind", "value", "attempt")).withColumn("first", first)
                       .join(real, (group == F.col("real_group")) & (F.col("new") == F.col("real_value")), "left")
                       .select("kind", "value", "attempt", (~F.col("first") | F.col("real_value").isNotNull()).alias("clashes")), "surrogates")
        if tried.where("clashes").isEmpty():
            return tried.drop("clashes")
        tried = tried.select("kind", "value", (F.col("attempt") + F.col("clashes").cast("int")).alias("attempt"))


def with_surrogates(docs: DataFrame, key: str, column: str = "n_replaced") -> DataFrame:
    """``docs`` with values in ``text`` replaced, and their number in ``column``, which must be new."""
    hashed = unused_name(docs, "text_hash")
    values = stored(docs.select(F.xxhash64("text").alias(hashed), F.explode(_values(F.col("text").cast("string"))).alias("v"))
                    .select(hashed, "v.*").distinct(), "values")
    kinds = stored(name_kinds(values.select("kind", "value").distinct()), "kinds")
    attempts = attempts_needed(kinds.select(F.col("settled").alias("kind"), "value").distinct(), key)
    again = (kinds.join(attempts.withColumnRenamed("kind", "settled"), ["settled", "value"])
             .where((F.col("attempt") > 0) | (F.col("kind") != F.col("settled"))))
    # Texts with a value whose first surrogate clashed or whose kind other texts decide; read from files, so Spark
    # knows their size.
    retried = unused_name(docs, "retried")
    by_text = stored(values.join(again, ["kind", "value"]).groupBy(hashed)
                     .agg(F.collect_list(F.struct("kind", "value", "settled", "attempt")).alias(retried)), "retried")

    @F.arrow_udf(T.StructType().add("text", T.StringType()).add("n", T.LongType()))
    def replace(texts: pa.Array, retries: pa.Array) -> pa.Array:
        rows = [replaced(t.as_py(), key, {(r["kind"], r["value"]): (r["settled"], r["attempt"]) for r in again.as_py() or []})
                for t, again in zip(texts, retries)]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())], names=["text", "n"])

    new = unused_name(docs, "replaced")
    out = (docs.withColumn(hashed, F.xxhash64("text")).join(by_text, hashed, "left")
           .withColumn(new, replace(F.col("text").cast("string"), F.col(retried))))
    return out.select(*(F.col(f"{new}.text").alias(c) if c == "text" else F.col(c) for c in docs.columns), F.col(f"{new}.n").alias(column))


def private_documents(spark: SparkSession, folder: str, key: str = TRIAL_KEY) -> DataFrame:
    """Every document of ``documents`` with surrogates for its personal data and secrets."""
    return with_surrogates(read_table(spark, folder, "documents").select("doc_id", "text"), key)
