"""Personal data replaced by surrogates of the same kind.

Each distinct e-mail address, phone number, IP address, card or bank account number,
account key or word of a titled name gets one surrogate made from a secret key, so that
mentions of one entity stay mentions of one entity, in all documents. People are found by
their title; where their names stand without one in the same document, they are replaced
too. A surrogate keeps the form: digits stay digits, cards keep their issuer digit and a
valid check digit, bank accounts their country and valid check digits, names keep gender and
script. Surrogates that two entities would share, or that are themselves found in the texts,
are made again, and made longer once a form is used up. Everything is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.storing import stored

BROADCAST_ROWS = 200_000
# Rounds in which a surrogate keeps the length of its entity while it looks for a free value.
SAME_LENGTH_ROUNDS = 3

# Titles before names in English, German, French, Spanish and Russian: of women, of men and of either.
TITLES_F = r"Mrs\.?|Ms\.?|Miss|Frau|Mme\.?|Madame|Mlle\.?|Mademoiselle|Sra\.?|Srta\.?|[Ss]eñora|[Ss]eñorita|[Dd]oña|г-жа"
TITLES_M = r"Mr\.?|Herrn?|M\.|Monsieur|Sr\.?|[Ss]eñor|don|г-н"
TITLES = r"Dr\.?|Dra\.|Prof\.?|Professor"

# A word of a name, also one of several parts; initials and small words that may stand before it.
NAME_WORD = r"\p{Lu}(?:\p{L}|['’\-](?=\p{Lu}))+"
BEFORE_NAMES = r"(?:\p{Lu}\.|von|van|den|der|de|del|della|di|da|la|le) "

# What counts as personal data, tried in this order at each place of a text.
PATTERNS = {
    "email": r"[\w.%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)*\.[A-Za-z]{2,}",
    "access_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "secret": r"(?i:(?<=password=)|(?<=token = \")|(?<=token=)|(?<=secret=)|(?<=api_key=))[^\s\"']{8,}",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "ipv6": r"(?<![\w:.])(?=[0-9A-Fa-f]{0,4}:)(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
            r"|(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?)(?![\w:])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ssn": r"(?<![\d\-])\d{3}-\d{2}-\d{4}(?![\d\-])",
    "phone": r"(?<!\w)\+\d{1,3}[ .\-]?\(?\d{2,4}\)?(?:[ .\-]?\d{2,4}){2,3}(?!\d)",
    # Three, three and four digits; a trunk zero; or nine digits from 6 to 9 on in the groups usual in Spain.
    "national_phone": r"(?<![\w+\-.]|\d )(?=[(\d])(?:(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .\-])\d{3}[ .\-]\d{4}"
                      r"|\(0\d{1,4}\) ?\d{2,4}(?:[ \-]?\d{2,4}){1,3}|0[1-9]\d{8,9}|0[1-9](?:[ .\-]\d{2}){4}"
                      r"|0[1-9]\d{1,3}(?: ?/ ?|[ \-])(?:\d{3,4}(?:[ \-]\d{2,5}){1,2}|\d{4,8})|0\d(?: \d{4}){2}"
                      r"|[6-9]\d{2}(?:[ \-]\d{3}){2}|[6-9]\d{2}(?:[ \-]\d{2}){3})(?![\w\-]|\.\d)",
    "card": r"(?<!\w)\d{4}(?:[ \-]?\d{4}){2}[ \-]?\d{1,7}(?!\w)",
    "name": rf"(?=\p{{Lu}}[\p{{Ll}}'’.]|{BEFORE_NAMES})(?<=(?<![\p{{L}}\d])(?:{TITLES_F}|{TITLES_M}|{TITLES}) )"
            rf"(?!(?:{TITLES})(?!\p{{L}}))(?:{BEFORE_NAMES})*{NAME_WORD}(?: (?:{BEFORE_NAMES})*{NAME_WORD}){{0,2}}",
}

# First names by script and gender; a gender that can't be told takes either.
FIRST_NAMES = {
    "latin_f": "Alice Anna Clara Diana Elena Emma Flora Grace Helen Ida Julia Laura Maria Nora Olivia Rosa".split(),
    "latin_m": "Adam Albert Bruno Carl David Eric Felix Hugo Ivan Jonas Leo Martin Oscar Paul Simon Victor".split(),
    "cyrillic_f": "Алла Анна Вера Галина Дарья Елена Ирина Лидия Мария Нина Ольга Раиса Софья Тамара Юлия Яна".split(),
    "cyrillic_m": "Антон Борис Вадим Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Степан Юрий".split(),
}
SYLLABLES = {"latin": "ba de fo gi ka le mo ni po ra se ti vo wa zu ha".split(),
             "cyrillic": "ба де фо ги ка ле мо ни по ра се ти во ва зу ха".split()}


def _pattern() -> str:
    return "|".join(f"(?:{p})" for p in PATTERNS.values())


def _kind(value: Column) -> Column:
    """The kind of an entity, told from the value alone."""
    kind = F.when(value.rlike("^[^@]+@[^@]+$"), "email").when(value.rlike("^(AKIA|ASIA)[0-9A-Z]{16}$"), "access_key")
    kind = kind.when(value.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "ip").when(value.rlike(r"^\+"), "phone")
    kind = kind.when(value.rlike(f"^(?:{PATTERNS['ipv6']})$"), "ipv6").when(value.rlike(f"^(?:{PATTERNS['iban']})$"), "iban")
    kind = kind.when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), "ssn")
    kind = kind.when(value.rlike(f"^(?:{PATTERNS['national_phone']})$"), "national_phone")
    return kind.when(value.rlike(r"^\d[\d \-]{11,}$"), "card").otherwise("secret")


def _signs(value: Column) -> Column:
    """The characters of a string as an array."""
    return F.filter(F.split(value, "(?!^)"), lambda c: c != "")


def _surrogate(value: Column, kind: Column, gender: Column, attempt: Column, key: str) -> Column:
    """A value of the same form, from the keyed digest of the entity and the attempt."""
    digest = F.sha2(F.concat_ws("\x01", F.lit(key), kind, value, attempt.cast("string")), 512)

    def number(i) -> Column:
        """A number from 0 to 65535 for the i-th character (from 0)."""
        return F.conv(F.substr(digest, (i * 3) % 120 + 1, F.lit(4)), 16, 10).cast("int")

    def letters(first: str, n: int, i) -> Column:
        return F.char(F.lit(ord(first)) + (number(i) + i) % n)

    signs = _signs(value)
    kept = F.when(kind == "email", F.length(value) - F.instr(F.reverse(value), ".")).otherwise(F.length(value))
    skipped = F.when(kind == "phone", F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .\-(])", 0))).when(
        kind == "national_phone", F.length(F.regexp_extract(value, r"^\(?\d", 0))).when(
        kind == "card", 1).when(kind == "access_key", 4).when(kind == "iban", 2).otherwise(0)
    same_form = F.array_join(F.transform(signs, lambda c, i: F.when((i < skipped) | (i >= kept), c)
                             .when(c.rlike("[0-9]"), letters("0", 10, i)).when(c.rlike("[a-f]"), letters("a", 6, i))
                             .when(c.rlike("[g-z]"), letters("g", 20, i)).when((kind == "ipv6") & c.rlike("[A-F]"), letters("A", 6, i))
                             .when(c.rlike("[A-Z]"), letters("A", 26, i))
                             .otherwise(c)), "")
    ip = F.concat_ws(".", *(1 + number(F.lit(i)) % 254 for i in range(4)))

    digits = F.regexp_replace(same_form, "[^0-9]", "")
    doubled = F.aggregate(F.transform(_signs(F.reverse(F.substr(digits, F.lit(1), F.length(digits) - 1))),
                                      lambda c, i: F.when(i % 2 == 1, c.cast("int")).otherwise(
                                          2 * c.cast("int") - F.when(c.cast("int") > 4, 9).otherwise(0))),
                          F.lit(0), lambda a, x: a + x)
    card = F.concat(F.substr(same_form, F.lit(1), F.length(same_form) - 1), ((10 - doubled % 10) % 10).cast("string"))

    account = F.regexp_replace(F.concat(F.substr(same_form, F.lit(5)), F.substr(same_form, F.lit(1), F.lit(2))), " ", "")
    rest = F.aggregate(_signs(account), F.lit(0), lambda a, c: F.when(c.rlike("[0-9]"), (a * 10 + c.cast("int")) % 97)
                       .otherwise((a * 100 + F.ascii(c) - 55) % 97))
    iban = F.concat(F.substr(same_form, F.lit(1), F.lit(2)), F.lpad((98 - rest * 100 % 97).cast("string"), 2, "0"),
                    F.substr(same_form, F.lit(5)))

    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    sex = F.coalesce(gender, F.when(number(F.lit(9)) % 2 == 0, "f").otherwise("m"))

    def pick(table: dict[str, list[str]], name: Column, i: int) -> Column:
        lists = F.create_map(*(x for k, v in table.items() for x in (F.lit(k), F.lit(v))))
        return F.element_at(F.element_at(lists, name), 1 + number(F.lit(i)) % 16)

    def syllables(n: Column) -> Column:
        """That many syllables of the script."""
        known = F.element_at(F.create_map(*(x for k, v in SYLLABLES.items() for x in (F.lit(k), F.lit(v)))), script)
        return F.array_join(F.transform(F.sequence(F.lit(1), n), lambda i: F.element_at(known, 1 + number(i) % 16)), "")

    surname = F.initcap(syllables(5 + attempt))
    given = F.concat(pick(FIRST_NAMES, F.concat_ws("_", script, sex), 0),
                     F.when(attempt > 0, F.concat(F.lit("-"), F.initcap(syllables(attempt + 1)))).otherwise(""))
    made = (F.when(kind == "ip", ip).when(kind == "card", card).when(kind == "iban", iban).when(kind == "surname", surname)
            .when(kind == "given", given).otherwise(same_form))
    longer = attempt - SAME_LENGTH_ROUNDS
    address = F.concat_ws(":", *(F.substr(digest, F.lit(4 * i + 1), F.lit(4)) for i in range(8)))
    return (F.when((longer <= 0) | kind.isin("given", "surname"), made).when(kind.isin("ip", "ipv6"), address)
            .when(kind == "email", F.concat(F.substr(digest, F.lit(1), 4 * longer), made))
            .otherwise(F.concat(made, F.substr(F.regexp_replace(digest, "[a-f]", ""), F.lit(1), 3 * longer))))


def _mentions(docs: DataFrame, pattern: str) -> DataFrame:
    """Entities of each document: value, and for words of names also their role and whether a woman's title goes before."""
    every = f"{TITLES_F}|{TITLES_M}|{TITLES}"

    def entities(value: Column, i: Column) -> Column:
        before = F.substr(F.get("gaps", i), F.greatest(F.lit(1), F.length(F.get("gaps", i)) - 20))
        female = F.when(before.rlike(rf"(?<!\p{{L}})(?:{TITLES_F}) $"), True).when(
            before.rlike(rf"(?<!\p{{L}})(?:{TITLES_M}) $"), False)
        words = F.regexp_extract_all(value, F.lit(NAME_WORD), F.lit(0))
        parts = F.transform(words, lambda word, j: F.struct(
            word.alias("value"), F.when(j == F.size(words) - 1, "surname").otherwise("given").alias("role"), female.alias("female")))
        return F.when(before.rlike(rf"(?<!\p{{L}})(?:{every}) $"), parts).otherwise(F.array(F.struct(
            value.alias("value"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("boolean").alias("female"))))

    found = docs.select("doc_id", "text").where(F.regexp_like("text", F.lit(pattern))).select(
        "doc_id", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"), F.split("text", pattern).alias("gaps"))
    return found.select("doc_id", F.explode_outer(F.flatten(F.transform("found", entities))).alias("at")).select(
        "doc_id", "at.*").distinct()


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and a column n_replaced.

    All other columns, their order and all rows stay, repeated ones too; a
    column n_replaced that was there before gives way. A null text stays null.
    The same ``key`` gives the same surrogates for the same texts, so whoever
    knows it can test guesses: keep it secret. n_replaced counts the places
    that the patterns found, not later mentions of a person without a title.
    """
    pattern = _pattern()
    mentions = stored(_mentions(docs, pattern))
    entities = (mentions.groupBy("value").agg(F.max("female").alias("female"), F.max("role").alias("role"))
                .withColumn("kind", F.coalesce("role", _kind(F.col("value"))))
                .withColumn("gender", F.when(F.col("female"), "f").when(~F.col("female"), "m")))

    made = entities.withColumn("attempt", F.lit(0))
    while True:
        made = stored(made.withColumn("surrogate", _surrogate(F.col("value"), F.col("kind"), F.col("gender"),
                                                              F.col("attempt"), key)))
        owners = made.groupBy("surrogate").agg(F.min("value").alias("owner"))
        taken = made.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        clash = F.col("real").isNotNull() | (F.col("owner") != F.col("value"))
        checked = (made.join(owners, "surrogate").join(taken, "surrogate", "left")
                   .withColumn("clash", clash).drop("owner", "real"))
        if checked.where("clash").isEmpty():
            break
        made = checked.withColumn("attempt", F.col("attempt") + F.col("clash").cast("int")).drop("clash", "surrogate")

    swaps = (mentions.groupBy("doc_id", "value").agg(F.max("role").alias("role")).join(made.select("value", "surrogate"), "value")
             .groupBy(F.col("doc_id").alias("_doc")).agg(
                 F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_swaps"),
                 (F.count("role") > 0).alias("_named")))
    if swaps.count() <= BROADCAST_ROWS:
        swaps = F.broadcast(swaps)
    found = (docs.join(swaps, docs["doc_id"] == swaps["_doc"], "left")
             .withColumn("_found", F.when(F.col("_swaps").isNotNull(), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
             .withColumn("_gaps", F.when(F.col("_swaps").isNotNull(), F.split("text", pattern))))

    def renamed(part: Column) -> Column:
        """A part of a text with the words of the document's names replaced."""
        words = F.regexp_extract_all(part, F.lit(NAME_WORD), F.lit(0))
        return F.when(F.col("_named"), F.array_join(F.transform(F.split(part, NAME_WORD), lambda rest, i: F.concat(
            rest, F.coalesce(F.element_at("_swaps", F.get(words, i)), F.get(words, i), F.lit("")))), "")).otherwise(part)

    text = F.array_join(F.transform("_gaps", lambda gap, i: F.concat(
        renamed(gap), F.coalesce(F.element_at("_swaps", F.get("_found", i)), renamed(F.get("_found", i)), F.lit("")))), "")
    columns = [F.when(F.col("_found").isNotNull(), text).otherwise(F.col("text")).alias("text") if c == "text"
               else docs[c] for c in docs.columns if c != "n_replaced"]
    return found.select(*columns, F.coalesce(F.size("_found"), F.lit(0)).alias("n_replaced"))
