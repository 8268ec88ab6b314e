"""Judging web pages by their addresses: site rules first, then a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path

STRICT, SOFT = 2, 1
SOFT_HITS = 2
# Terms of addresses to leave out. One strict term is enough; soft ones count together.
VOCABULARY = {
    **dict.fromkeys(["adult", "casino", "escort", "hentai", "hardcore", "nude", "pills", "porn", "porno", "sex", "viagra", "xxx"], STRICT),
    **dict.fromkeys(["ads", "bet", "bonus", "cheap", "clicks", "dating", "free", "hot", "loan", "lottery", "poker", "promo",
                     "slots", "track", "tracker", "webcam", "win"], SOFT),
}
# (host, path, verdict): for the host and its subdomains, where the page's path begins so.
SITE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty where the url is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def term_hits(urls: DataFrame, vocabulary: Mapping[str, int], url_col: str = "url") -> DataFrame:
    """``urls`` with strict_terms and soft_terms: how many distinct terms of each kind it has.

    A term counts where no ASCII letter stands on either side, whatever its case.
    """
    schema = urls.withColumns({"strict_terms": F.lit(0), "soft_terms": F.lit(0)}).schema
    kept = urls.columns
    terms = {term.lower(): weight for term, weight in vocabulary.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()
        letter = frozenset(_LOWER)
        for batch in batches:
            strict, soft = [], []
            for url in batch.column(url_col).to_pylist():
                url = (url or "").lower()
                found = {term for end, term in automaton.iter(url) if url[end + 1:end + 2] not in letter
                         and (end < len(term) or url[end - len(term)] not in letter)} if terms else set()
                strict.append(sum(terms[x] == STRICT for x in found))
                soft.append(len(found) - strict[-1])
            yield pa.record_batch([*(batch.column(x) for x in kept), pa.array(strict, pa.int32()), pa.array(soft, pa.int32())],
                                  names=schema.names)

    return urls.mapInArrow(run, schema)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = (), vocabulary: Mapping[str, int] = VOCABULARY,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id_col, host, path, rule, verdict, strict_terms, soft_terms) for every row of ``pages``.

    The longest site rule that fits decides. Without one, a page is blocked for one strict
    term or two distinct soft ones and allowed otherwise, as a null or empty url is.
    """
    host, path = host_and_path(F.col("url"))
    scored = term_hits(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), vocabulary)
    scored = scored.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for site, start, decision in sorted(rules, key=lambda x: len(x[0] + x[1])):  # the longest is asked first
        fits = ((F.col("host") == site) | F.col("host").endswith(f".{site}")) & F.col("path").startswith(start)
        rule, verdict = F.when(fits, site + start).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    unwanted = (F.col("strict_terms") > 0) | (F.col("soft_terms") >= SOFT_HITS)
    return scored.select(F.col("id").alias(id_col), "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, F.when(unwanted, "block").otherwise("allow")).alias("verdict"), "strict_terms", "soft_terms")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's verdict by the site rules and the vocabulary."""
    return judge_urls(spark.read.parquet(table_path(root, "pages")), SITE_RULES)
