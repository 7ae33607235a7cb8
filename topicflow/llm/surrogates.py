"""Personal data replaced by surrogates: keyed, of the same type, and distinct.

E-mail addresses, phone, card and social security numbers, IP addresses, secrets and names behind a title
are found in the texts, and so is every other mention of such a name in the same text. Each entity gets a surrogate derived from a secret key and the
entity itself, so that the same person is the same surrogate everywhere, whatever the
spelling of a number or the case of an address. A surrogate keeps length, case,
punctuation and script; card numbers stay valid, octets stay below 256, a given name keeps
the ending of its gender, which most of its titles in the corpus decide. Before any text is changed, all surrogates are checked against
each other and against all entities of the corpus; those that collide are drawn again.

Everything runs as DataFrame expressions. Only texts that hold an entity are joined with
their surrogates; an entity that very many texts share is one row of the join's small side.

Defined cases: null and empty texts stay as they are; other columns pass through; rows that
repeat an id or a text are treated alike; an entity that no surrogate of its own length is
left for gets a longer one.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.checkpoints import materialize
from topicflow.llm.tables import read_table

KEY_CONF = "spark.topicflow.surrogateKey"
DRAWS = 6

FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Г-жа|Κυρία"
MALE_TITLES = "Mr|Herr|Señor|Sr|Monsieur|Г-н|Κύριος"
OTHER_TITLES = "Dr|Prof"

# What stands between a secret's label and its value: a sign with optional spaces and quotes.
ASSIGNED = r"""(?<=[=:] {0,2}["']?)"""
LABELLED = r"""(?<=(?i:password|passwd|secret|token|api_key)["']? {0,2}[=:] {0,2}["']?)"""

# A possessive s is not part of a name.
NAME_WORD = r"\p{Lu}(?=\p{L}|['-]\p{L}{2})\p{L}{0,30}+(?:['-]\p{L}{2,30}+){0,3}+"
NAME_WORDS = 6  # behind a title; more words with capitals are a heading, not a name
NAME_KINDS = ["given_f", "given_m", "given", "family", "mention"]

PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}+",
    "ip": r"(?=\d)(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d|@)",
    "card": r"(?<![\w.])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?!\w)",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?!\w)|(?<!\w)\+\d{8,15}(?!\w)"
             r"|(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(0\) ?)?\d{1,3}(?:[ .-]\d{2}){3,4}|0\d(?:[ .-]\d{2}){4}|[6-9]\d{2}(?:[ .-]\d{2}){3})(?!\w)",
    "ssn": r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "secret": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)|(?<!\w)(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?!\w)"
              rf"|{ASSIGNED}{LABELLED}[^\s\"',;]{{6,}}+",
    "name": rf"(?<!\w)(?:{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES})\.? {NAME_WORD}(?: {NAME_WORD}){{0,{NAME_WORDS - 1}}}",
}
# All but addresses of machines start where a word does; trying them only there makes a search
# several times faster.
AT_WORD_STARTS = "|".join(f"(?:{p})" for kind, p in PATTERNS.items() if kind != "ip")
ANY_ENTITY = rf"{PATTERNS['ip']}|(?<!\w)(?=[\wГΚ.%+(-]|{ASSIGNED}\S)(?:{AT_WORD_STARTS})"

# Letters that may stand for each other: a surrogate keeps vowels, consonants and script.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäãåéèêëíìîïóòôöõúùûü", "çñšžčćł",
             "ёэю", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουωάέήίόύώ", "βγδζθκλμνξπρσςτφχψ"]
OTHER_LETTERS = "bdfghklmnprstvwz"  # for letters of no alphabet above
LONG_SECRET = 128  # a longer one is replaced by digits of its digest, without looking at each character
HEX_ALPHABETS = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz"]
ENDINGS = {"given_f": {"a": "a-zà-ÿ", "а": "а-я", "α": "α-ωά-ώ"}, "given_m": {"o": "a-zà-ÿ", "о": "а-я", "ο": "α-ωά-ώ"}}

SEPARATORS = " ().-"
SEPARATED = ["phone", "card", "ssn"]


def _pool(kind: Column) -> Column:
    """What shares one set of surrogates: all parts of names do, others go by kind."""
    return F.when(kind.isin(NAME_KINDS), F.lit("name")).otherwise(kind)


def _names(matches: Column) -> Column:
    """The words of all names behind a title, also in capitals; a longer one comes before its beginning."""
    titled = F.filter(matches, lambda match: match.rlike(f"^(?:{PATTERNS['name']})$"))
    words = F.flatten(F.transform(titled, lambda match: F.slice(F.split(match, " "), 2, NAME_WORDS)))
    return F.sort_array(F.array_distinct(F.concat(words, F.transform(words, F.upper))), asc=False)


def _entity_parts(match: Column, names: Column) -> Column:
    """The entities in a match, as (kind, value): a name behind a title has several, others are one."""
    words = F.split(match, " ")
    title = F.regexp_replace(words[0], r"\.$", "")
    given = (F.when(title.rlike(f"^(?:{FEMALE_TITLES})$"), F.lit("given_f"))
             .when(title.rlike(f"^(?:{MALE_TITLES})$"), F.lit("given_m")).otherwise(F.lit("given")))
    part = lambda kind, value: F.struct(kind.alias("kind"), value.alias("value"))
    titled = F.transform(words, lambda word, i: part(
        F.when(i == 0, F.lit("title")).when(i == F.size(words) - 1, F.lit("family")).otherwise(given), word))
    kind = reduce(lambda rest, k: F.when(match.rlike(f"^(?:{PATTERNS[k]})$"), F.lit(k)).otherwise(rest),
                  ["phone", "ssn", "card", "ip", "email"], F.lit("secret"))
    return F.when(match.rlike(f"^(?:{PATTERNS['name']})$"), titled).otherwise(
        F.array(part(F.when(F.array_contains(names, match), F.lit("mention")).otherwise(kind), match)))


def _canonical(kind: Column, value: Column) -> Column:
    """One spelling for all spellings of an entity."""
    return F.when(kind.isin(SEPARATED), F.translate(value, SEPARATORS, "")).when(
        kind == "secret", value).otherwise(F.lower(value))


def _draw(kind: Column, value: Column, key: str, draw: Column) -> Column:
    """Surrogate of a canonical value, of the same length; another one for each ``draw``."""
    seed = F.concat_ws("|", F.lit(key), _pool(kind), draw, value)
    digits = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("|")), 256))
    number = lambda i: F.conv(F.substring(digits, i * 5 % 123 + 1, F.lit(5)), 16, 10).cast("int")

    def replace(character: Column, i: Column, alphabets: list[str]) -> Column:
        found = F.when(character.rlike(r"\p{L}"), F.substring(F.lit(OTHER_LETTERS), number(i) % len(OTHER_LETTERS) + 1, F.lit(1))).otherwise(character)
        for letters in alphabets:
            for own in dict.fromkeys((letters, letters.upper())):
                found = F.when(F.instr(F.lit(own), character) > 0,
                               F.substring(F.lit(own), number(i) % len(own) + 1, F.lit(1))).otherwise(found)
        return found

    def mapped(alphabets: list[str], kept: Column) -> Column:
        places = F.sequence(F.lit(0), F.length(value) - 1)
        return F.array_join(F.transform(places, lambda i: F.when(kept(i), F.substring(value, i + 1, F.lit(1))).otherwise(
            replace(F.substring(value, i + 1, F.lit(1)), i, alphabets))), "")

    plain = mapped(ALPHABETS, lambda i: F.when(kind == "email", i >= F.length(F.substring_index(value, ".", -1)) * -1 + F.length(value))
                   .when(kind == "phone", value.startswith("+") & (i < 2)).when(kind == "card", i == 0).otherwise(F.lit(False)))
    octets = F.array_join(F.transform(F.split(value, r"\."), lambda octet, i: (
        F.when(F.length(octet) == 1, number(i) % 9 + 1).when(F.length(octet) == 2, number(i) % 90 + 10)
        .otherwise(number(i) % 155 + 100)).cast("string")), ".")
    body = F.substring(plain, F.lit(1), F.length(plain) - 1)
    checked = F.filter(F.transform(F.split(F.lit("0 1 2 3 4 5 6 7 8 9"), " "), lambda d: F.concat(body, d)),
                       lambda number_: F.call_function("luhn_check", number_))[0]
    secret = mapped(HEX_ALPHABETS, lambda i: value.startswith("AKIA") & (i < 4))
    long = F.substring(F.repeat(F.sha2(seed, 256), (F.length(value) / 64).cast("int") + 1), F.lit(1), F.length(value))
    result = (F.when(kind == "ip", octets).when((kind == "secret") & (F.length(value) > LONG_SECRET), long).when(kind == "secret", secret)
              .when((kind == "card") & F.call_function("luhn_check", value), checked).otherwise(plain))
    for gender, endings in ENDINGS.items():
        for ending, script in endings.items():
            result = F.when((kind == gender) & value.rlike(f"[{script}]$"), F.concat(body, F.lit(ending))).otherwise(result)
    return result


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct canonical entities (kind, value).

    No two entities of a kind share a surrogate, nor do two parts of names, and no surrogate
    is an entity of the corpus. Of those that collide one keeps its surrogate and the others draw again.
    """
    entities = open_ones = materialize(entities)
    pool = _pool(F.col("kind")).alias("pool")
    taken = entities.select(pool, F.col("value").alias("surrogate"))
    assigned = []
    surrogate = _draw(F.col("kind"), F.col("value"), key, F.col("draw"))
    for draw in range(DRAWS):
        drawn = open_ones.withColumn("draw", F.lit(draw)).withColumn("surrogate", surrogate)
        first = drawn.groupBy(pool, "surrogate").agg(F.min(F.struct("value", "kind")).alias("first")).join(taken, ["pool", "surrogate"], "left_anti")
        first = materialize(first.select("first.kind", "first.value", "surrogate"))
        assigned.append(first)
        open_ones = materialize(open_ones.join(first, ["kind", "value"], "left_anti"))
        if open_ones.isEmpty():
            break
        taken = taken.unionByName(first.select(pool, "surrogate"))
    else:
        longer = F.concat(surrogate, F.substring(F.sha2(F.concat_ws("|", F.lit(key), "value"), 256), 1, 24))
        assigned.append(open_ones.withColumn("draw", F.lit(DRAWS)).withColumn("surrogate", longer).drop("draw"))
    return reduce(DataFrame.unionByName, assigned)


def _settled(matches: DataFrame) -> DataFrame:
    """Distinct entities (kind, value); a name word has the kind that most of its mentions give it."""
    times = lambda kind: F.count_if(F.col("kind") == kind)
    found = matches.filter("kind <> 'title'").groupBy(_pool(F.col("kind")).alias("pool"), "value").agg(
        times("given_f").alias("f"), times("given_m").alias("m"), times("given").alias("given"))
    name = (F.when(F.col("f") > F.col("m"), F.lit("given_f")).when(F.col("m") > F.col("f"), F.lit("given_m"))
            .when(F.col("f") + F.col("given") > 0, F.lit("given")).otherwise(F.lit("family")))
    return found.select(F.when(F.col("pool") == "name", name).otherwise(F.col("pool")).alias("kind"), "value")


def _render(kind: Column, value: Column, surrogate: Column) -> Column:
    """A canonical surrogate with the separators and capitals of the original spelling."""
    separated = kind.isin(SEPARATED)

    def at(i: Column) -> Column:
        own = F.substring(value, i + 1, F.lit(1))
        before = F.substring(value, F.lit(1), i + 1)
        place = F.when(separated, F.length(F.translate(before, SEPARATORS, ""))).otherwise(i + 1)
        new = F.substring(surrogate, place, F.lit(1))
        return F.when(separated & (F.instr(F.lit(SEPARATORS), own) > 0), own).when(
            (own != F.lower(own)), F.upper(new)).otherwise(new)

    spelled = F.array_join(F.transform(F.sequence(F.lit(0), F.length(value) - 1), at), "")
    return F.when((kind == "secret") & (F.length(value) > LONG_SECRET), surrogate).otherwise(
        F.concat(spelled, F.substring(surrogate, F.length(_canonical(kind, value)) + 1, F.length(surrogate))))


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """(doc, text, kinds): each row of ``docs`` as a struct, its text with surrogates, and
    the kinds of entity replaced there, in order."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    has_entity = F.coalesce(F.col("text").rlike(ANY_ENTITY), F.lit(False))
    affected = rows.filter(has_entity).withColumn("digest", F.sha2("text", 256))

    found = lambda pattern: F.regexp_extract_all("text", pattern, F.lit(0))
    mentions = F.concat(F.lit(r"|(?<![\p{L}\p{N}_])(?:"), F.array_join("names", "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    matches = materialize(affected.select("digest", "text", found(F.lit(ANY_ENTITY)).alias("matches"))
                          .dropDuplicates(["digest"])
                          .withColumn("names", _names(F.col("matches")))
                          .withColumn("mentions", F.when(F.size("names") > 0, mentions).otherwise(F.lit("")))
                          .withColumn("matches", F.when(F.size("names") > 0, found(F.concat(F.lit(ANY_ENTITY), "mentions")))
                                      .otherwise(F.col("matches")))
                          .select("digest", "names", "mentions", F.posexplode("matches").alias("place", "match"))
                          .select("digest", "mentions", "place", F.posexplode(_entity_parts(F.col("match"), F.col("names"))).alias("part", "entity"))
                          .select("digest", "mentions", "place", "part", "entity.kind", F.col("entity.value").alias("spelling"))
                          .withColumn("value", _canonical(F.col("kind"), F.col("spelling")))
                          .withColumn("pool", _pool(F.col("kind"))))
    surrogates = assign_surrogates(_settled(matches), key).select(_pool(F.col("kind")).alias("pool"), "value", "surrogate")
    spelled = matches.join(surrogates, ["pool", "value"], "left").withColumn(
        "new", F.when(F.col("kind") == "title", F.col("spelling")).otherwise(_render(F.col("kind"), F.col("spelling"), F.col("surrogate"))))
    in_order = lambda *fields: F.sort_array(F.collect_list(F.struct(*fields)))
    whole = spelled.groupBy("digest", "place").agg(in_order("part", "new", "pool").alias("parts"), F.max("mentions").alias("mentions")).select(
        "digest", "mentions", "place", F.array_join("parts.new", " ").alias("new"),
        F.when(F.size("parts") > 1, F.lit("name")).otherwise(F.col("parts")[0]["pool"]).alias("kind"))
    news = whole.groupBy("digest").agg(in_order("place", "new", "kind").alias("news"), F.max("mentions").alias("mentions"))

    between = F.split("text", F.concat(F.lit(ANY_ENTITY), "mentions"), -1)
    rebuilt = F.array_join(F.zip_with(between, F.col("news.new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = affected.join(news, "digest").select("doc", rebuilt.alias("text"), F.col("news.kind").alias("kinds"))
    return rows.filter(~has_entity).withColumn("kinds", F.array().cast("array<string>")).unionByName(changed)


def surrogate_key(spark: SparkSession) -> str:
    """The secret key of this session's surrogates, from the setting ``KEY_CONF``.

    A session without one gets a random key: nobody can test guesses against its surrogates,
    and those of other sessions differ.
    """
    if not spark.conf.get(KEY_CONF, None):
        spark.conf.set(KEY_CONF, secrets.token_hex(32))
    return spark.conf.get(KEY_CONF)


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates for personal data."""
    found = replace_entities(read_table(spark, tables_dir, "documents"), surrogate_key(spark))
    return found.select("doc.doc_id", "text", "kinds")
