"""Response geolocation: client address to country through a caller's IPv4 range table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import nonblank

# Addresses that share their first 12 bits are looked up together: 1,048,576 at most.
BLOCK_BITS = 20
LOCAL = "Local"


def ipv4_number(c: Column) -> Column:
    """An IPv4 dotted quad as a number 0..2^32-1; null unless exactly four octets 0-255."""
    parts = F.split(F.trim(c), r"\.")
    octets = [F.try_element_at(parts, F.lit(i)).try_cast("bigint") for i in range(1, 5)]
    ok = (F.size(parts) == 4) & F.trim(c).rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$")
    for o in octets:
        ok = ok & o.between(0, 255)
    number = ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3]
    return F.when(ok, number)


def countries_of(numbers: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """(number, country) for the distinct ``numbers`` that a range holds.

    Of several ranges (ip_from, ip_to, country) the one that begins last counts. Addresses
    and ranges are sorted together, and a range marks the run of addresses between its ends,
    over the marks of those that begin before it. A range that reaches over several blocks of
    addresses is cut at their borders.
    """
    block = lambda c: F.shiftright(c, BLOCK_BITS).cast("int")
    asked = numbers.select(F.col("number").cast("bigint")).filter("number is not null").distinct().select(
        block("number").alias("block"), "number", F.lit(None).cast("bigint").alias("ip_to"), F.lit(None).cast("string").alias("country"))
    ranges = ip_ranges.select(F.explode(F.sequence(block("ip_from"), block("ip_to"))).alias("block"),
                              F.col("ip_from").alias("number"), "ip_to", "country")

    def look_up(table: pa.Table) -> pa.Table:
        ranges = table.filter(pc.is_valid(table.column("ip_to"))).sort_by("number")
        wanted = np.sort(table.filter(pc.is_null(table.column("ip_to"))).column("number").to_numpy())
        holder = np.full(len(wanted), -1)
        first = np.searchsorted(wanted, ranges.column("number").to_numpy(), "left")
        last = np.searchsorted(wanted, ranges.column("ip_to").to_numpy(), "right")
        for k in np.flatnonzero(first < last):
            holder[first[k]:last[k]] = k
        found = holder >= 0
        return pa.table({"number": wanted[found], "country": ranges.column("country").take(pa.array(holder[found]))})

    return asked.unionByName(ranges).groupBy("block").applyInArrow(look_up, "number bigint, country string")


def geolocate(df: DataFrame, ip_col: str, ip_ranges: DataFrame) -> DataFrame:
    """Add ``country``: that of the range holding the address, else 'Local'.

    Of a forwarded list, the first address counts: the client's own. Each distinct address
    is looked up once, and every row of ``df`` stays once.
    """
    keyed = df.withColumn("_ip", ipv4_number(F.substring_index(ip_col, ",", 1)))
    found = countries_of(keyed.select(F.col("_ip").alias("number")), ip_ranges).select(F.col("number").alias("_ip"), F.col("country").alias("_country"))
    return keyed.join(found, "_ip", "left").select(*df.columns, F.coalesce("_country", F.lit(LOCAL)).alias("country"))


def backfill_locations(responses: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """``responses`` with a location for those that had none or only 'Local'.

    source_ip is the respondent's own address: the first entry of the first filled column out
    of client_ip, forwarded_for and remote_addr. It is null where there is none. ``repaired``
    tells which rows were looked up; the others stay as they are.
    """
    lacks = ~nonblank("location") | (F.trim("location") == LOCAL)
    filled = F.coalesce(*[F.when(nonblank(c), F.col(c)) for c in ("client_ip", "forwarded_for", "remote_addr")])
    source = F.trim(F.substring_index(filled, ",", 1))
    marked = responses.withColumn("repaired", lacks).withColumn("source_ip", F.when(source != "", source))
    found = geolocate(marked.withColumn("_asked", F.when(F.col("repaired"), F.col("source_ip"))), "_asked", ip_ranges)
    return found.select(*[F.when(F.col("repaired"), F.col("country")).otherwise(F.col(c)).alias(c) if c == "location" else F.col(c)
                          for c in responses.columns], "source_ip", "repaired")
