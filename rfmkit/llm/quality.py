"""Rules that clean documents line by line and reject those with too little left.

Everything is built-in Spark expressions on one row, so documents are neither shuffled
nor sent to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.session import table_path

#: A line without closing punctuation passes if it has at least so many words or is source code.
LONG_LINE_WORDS = 8
#: A document is rejected if its lines lose more than this share of its characters.
MOST_LOST = 0.5
MIN_WORDS = 50
#: Most words, in percent, that may lie in repeated three-word windows.
MOST_REPEATED = 50
#: Characters that end a sentence in any script, with closing quotes and brackets after them; looked for in a line's last eight.
SENTENCE_END = r"""[.!?:;…。！？｡．।॥؟؛۔։՜՞።፧៖។៕၊။།༎᙮]["'”’»)\]」』]*$"""
#: Lines of source code: indented, ending in a bracket, comma or backslash, a comment, or an assignment.
CODE = r"^(\t| {2,})\S|[{}()\[\],\\]\s*$|^\s*(#|//|/\*|--)|\w\s*[-+*/:]?=\s*\S"
#: Lines made of site navigation, in lower case: English, German, French and Spanish.
NAVIGATION = (r"^\W*((home|menu|login|log in|sign in|sign up|register|search|contact|about|next|previous|back|top|share|print|help|"
              r"startseite|menü|anmelden|registrieren|suche|kontakt|weiter|zurück|drucken|teilen|hilfe|impressum|"
              r"accueil|connexion|rechercher|suivant|précédent|retour|imprimer|partager|aide|"
              r"inicio|menú|iniciar sesión|buscar|contacto|siguiente|anterior|volver|imprimir|compartir|ayuda)\W*)+$")
#: Characters from which on a line is a paragraph, where a boilerplate phrase may be part of what it says.
PARAGRAPH = 120
#: Phrases of lines that sites put on every page, in lower case: English, German, French and Spanish.
BOILERPLATE = (r"\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|we use cookies|accept cookies|"
               r"enable javascript|subscribe to our newsletter|click here|lorem ipsum|"
               r"alle rechte vorbehalten|nutzungsbedingungen|datenschutzerklärung|wir verwenden cookies|hier klicken|"
               r"tous droits réservés|conditions d.utilisation|politique de confidentialité|nous utilisons des cookies|cliquez ici|"
               r"todos los derechos reservados|términos de uso|política de privacidad|(usamos|utilizamos) cookies|haga clic aquí)")
SPACE = " \t\n\x0b\f\r"


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the array."""
    count = F.size(words)
    # One sortable number per window: its hash, with its position in the low bits.
    bits = F.length(F.bin(count.cast("long"))).cast("int")
    room = F.call_function("shiftleft", F.lit(1).cast("long"), bits)
    packed = F.when(count > 2, F.sort_array(F.transform(F.sequence(F.lit(0), count - 3), lambda i: (
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(-room)).bitwiseOR(i.cast("long")))))

    def equal(a: Column, b: Column) -> Column:
        i, j = (x.bitwiseAND(room - 1).cast("int") for x in (a, b))
        return (a.bitwiseAND(-room) == b.bitwiseAND(-room)) & (F.get(words, i) == F.get(words, j)) & (
            F.get(words, i + 1) == F.get(words, j + 1)) & (F.get(words, i + 2) == F.get(words, j + 2))

    return F.struct(packed.alias("packed"), room.alias("room")), equal


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``row``, with figures, cleaned text and verdict of each.

    Words are runs of anything but white space; a null text has none. Added columns:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    clean_text, the lines that pass; repeated rows are judged each, and an empty table stays
    empty. A line fails if it is short, ends without punctuation and is no source code, is navigation, or holds a boilerplate phrase and is no paragraph or
    consists mostly of such phrases; blank lines pass.
    """
    text = F.coalesce("row.text", F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row")).select(
        "row", F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words"), F.split(text, "\n").alias("lines"))
    windows, equal = repeated_words(F.col("words"))
    rows = rows.select("*", windows.alias("windows"))
    packed, room = F.col("windows.packed"), F.col("windows.room")
    again = F.filter(packed, lambda x, i: F.coalesce(equal(x, F.get(packed, i - 1)), F.lit(False)) | F.coalesce(
        equal(x, F.get(packed, i + 1)), F.lit(False)))
    rows = rows.select("*", F.coalesce(F.sort_array(F.transform(again, lambda x: x.bitwiseAND(room - 1))), F.array().cast("array<long>")).alias("again"))
    covered = F.aggregate("again", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")), lambda total, at: F.struct(
        (total["n"] + at + 3 - F.greatest(total["end"], at)).alias("n"), (at + 3).alias("end")), lambda total: total["n"])

    filled = F.filter("lines", lambda line: F.btrim(line, F.lit(SPACE)) != "")
    low = lambda line: F.lower(F.btrim(line, F.lit(SPACE)))
    boilerplate = lambda line: line.rlike(BOILERPLATE) & (
        (F.length(line) < PARAGRAPH) | (2 * F.length(F.regexp_replace(line, BOILERPLATE, "")) < F.length(line)))
    passes = lambda line: (F.btrim(line, F.lit(SPACE)) == "") | (
        (F.substring(F.btrim(line, F.lit(SPACE)), -8, 8).rlike(SENTENCE_END) | (F.size(F.split(low(line), r"\s+")) >= LONG_LINE_WORDS) | line.rlike(CODE))
        & ~boilerplate(low(line)) & ~((F.length(line) < 200) & low(line).rlike(NAVIGATION)))
    rows = rows.select(
        "row", F.size("words").cast("long").alias("n_words"), F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.octet_length(text) - F.octet_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size(filled) - F.size(F.array_distinct(filled))).cast("long").alias("n_dup_lines"), covered.alias("n_repeat_words"),
        F.array_join(F.filter("lines", passes), "\n").alias("clean_text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return rows.select("*", failed.alias("base_failed"), (
        ~failed & (F.char_length("clean_text") >= (1 - MOST_LOST) * F.char_length(text))).alias("kept"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with the lines that pass; n_chars, if there is one, is counted anew.

    Null texts go, as they have no words, and repeated rows all stay or all go.
    """
    new = {"text": F.col("clean_text"), "n_chars": F.char_length("clean_text").cast("long")}
    row = F.struct(*(new.get(name, F.col("row")[name]).alias(name) for name in docs.columns))
    # Not a filter: Spark would move it below the steps above and repeat them all inside it.
    return judged(docs).select(F.explode(F.when(F.col("kept"), F.array(row))).alias("row")).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return judged(spark.read.parquet(table_path(tables_dir, "documents"))).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
