"""Recommendations: the titles most like each title, by the people and genres they share.

Two titles can meet in three ways, and each way has a form that stays small however common a person or genre is:

* through a person of few titles: those titles are compared pair by pair;
* through genres alone: of all titles that share a given number of genres with a title, the most similar ones are
  simply those with the fewest people and genres, so a few per distinct set of genres are enough;
* through a person of very many titles: as for genres, over the distinct sets of genres and such people.

The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestar.operators.lookup import broadcast_if_small
from cinestar.plans.catalogue import Catalogue

# People of more titles than this are too common for comparing their titles pair by pair.
MANY_TITLES = 200
# Sets of genres whose candidates are broadcast: each holds some 50 short rows.
MAX_SETS = 20_000
# Tasks that share the partners of one person or genre.
PARTS = 16


def _similarity(shared: Column, one: Column, other: Column) -> Column:
    """Shared traits divided by the traits that at least one of two titles has."""
    return shared / (one + other - shared)


def _traits(cat: Catalogue, many: int) -> tuple[DataFrame, DataFrame]:
    """``TitleKey, trait`` of people with few titles, and each title's ``size``, ``genres`` and ``stars``.

    ``size`` counts all people and genres of a title; ``stars`` are its people with more than ``many`` titles.
    People have even numbers as traits and genres odd ones.
    """
    people = cat.gold("dim_principals").select("TitleKey", "NameKey").union(cat.gold("bridge_title_crew").select("TitleKey", "NameKey"))
    people = people.select("TitleKey", (F.col("NameKey").cast("bigint") * 2).alias("trait")).distinct()
    genres = cat.gold("bridge_title_genre").select("TitleKey", (F.col("GenreKey").cast("bigint") * 2 + 1).alias("trait")).distinct()
    people = cat.stage(people, "people-as-traits")
    stars = people.groupBy("trait").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > many).select("trait")
    stars = broadcast_if_small(cat.stage(stars, "people-of-many-titles"))
    starring = people.join(stars, "trait", "left_semi")
    everything = (people.select("TitleKey", F.lit(None).cast("bigint").alias("genre"), F.lit(None).cast("bigint").alias("star"), F.lit(1).alias("n"))
                  .union(genres.select("TitleKey", "trait", F.lit(None), F.lit(1)))
                  .union(starring.select("TitleKey", F.lit(None), "trait", F.lit(0))))
    titles = everything.groupBy("TitleKey").agg(F.sum("n").alias("size"), F.array_sort(F.collect_set("genre")).alias("genres"),
                                                F.array_sort(F.collect_set("star")).alias("stars"))
    titles = titles.join(cat.gold("dim_title").select("TitleKey", "Tconst"), "TitleKey")
    return people.join(stars, "trait", "left_anti"), cat.stage(titles, "traits-of-titles")


def _through_people(people: DataFrame, titles: DataFrame) -> DataFrame:
    """``Tconst, similar_tconst, similarity`` of titles that share one of ``people``, if similar enough for either title.

    ``titles`` have a ``least`` similarity, below which a pair cannot be among the best of a title.  Pairs are by far the
    most rows here, so they carry numbers alone, and only those that are left get their title ids.
    """
    cast = people.join(titles, "TitleKey").select("trait", F.col("TitleKey").cast("bigint").alias("one"), "size", "least",
                                                  F.concat("genres", "stars").alias("common"))
    other = cast.toDF("trait", "other", "other_size", "other_least", "other_common")
    pairs = (cast.join(other, "trait").filter("one < other")
             .select("one", "other", (F.col("size") + F.col("other_size")).alias("sizes"), F.least("least", "other_least").alias("least"),
                     F.size(F.array_intersect("common", "other_common")).alias("common"))
             .groupBy("one", "other", "sizes", "least", "common").agg(F.count(F.lit(1)).alias("people")))
    pairs = pairs.withColumn("similarity", _similarity(F.col("people") + F.col("common"), F.col("sizes"), F.lit(0))).filter("similarity >= least")
    ids = titles.select(F.col("TitleKey").cast("bigint").alias("key"), "Tconst", "least")
    pairs = (pairs.select("one", "other", "similarity").join(ids.toDF("one", "id", "least"), "one")
             .join(ids.toDF("other", "other_id", "other_least"), "other"))
    both = [F.struct(F.col(one).alias("Tconst"), F.col(other).alias("similar_tconst"), "similarity", F.col(least).alias("least"))
            for one, other, least in (("id", "other_id", "least"), ("other_id", "id", "other_least"))]
    return pairs.select(F.inline(F.array(*both))).filter("similarity >= least").drop("least")


def _sets_that_meet(sets: DataFrame) -> DataFrame:
    """``leader, other, shortest, shared``: all sets with a common ``through``, and how many traits they share.

    A person or genre may be in nearly every set, so the partners of each are dealt to ``PARTS`` tasks.
    """
    spark = sets.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    sets = sets.withColumn("trait", F.explode("through"))
    mine = sets.select("trait", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), "leader", "traits", "through")
    other = sets.select("trait", F.pmod(F.xxhash64("leader"), F.lit(PARTS)).cast("int").alias("part"), F.col("leader").alias("other"), "shortest",
                        F.col("traits").alias("other_traits"), F.col("through").alias("other_through"))
    pairs = mine.repartition(tasks, "trait", "part").join(other.repartition(tasks, "trait", "part"), ["trait", "part"])
    # Sets that share several traits meet once, at the first of them.
    return (pairs.filter(F.array_intersect("through", "other_through")[0] == F.col("trait"))
            .select("leader", "other", "shortest", F.size(F.array_intersect("traits", "other_traits")).alias("shared")))


def _through_sets(cat: Catalogue, titles: DataFrame, through: str, traits: Column, k: int) -> DataFrame:
    """``TitleKey, Tconst, best``: the ``k`` titles most like each title among those that share one of its ``through``.

    They are judged by ``traits`` alone and listed best first, as ``minus`` their similarity and ``similar_tconst``.
    At equal numbers of shared traits the shorter title is more similar, so ``k + 1`` titles (one may be the title
    itself) are kept per set of traits and number shared.
    """
    titles = titles.filter(F.size(through) > 0).select("TitleKey", "Tconst", "size", F.col(through).alias("through"), traits.alias("traits"))
    shortest = Window.partitionBy("traits").orderBy("size", "Tconst")
    sets = (titles.withColumn("n", F.row_number().over(shortest)).filter(F.col("n") <= k + 1)
            .groupBy("traits", "through").agg(F.array_sort(F.collect_list(F.struct("size", "Tconst"))).alias("members")))
    # A set is known by its shortest title.
    sets = cat.stage(sets.withColumns({"leader": F.col("members")[0]["Tconst"], "shortest": F.col("members")[0]["size"]}), f"sets-of-{through}")
    pairs = _sets_that_meet(sets)
    # The k + 1 shortest titles lie in the k + 1 sets with the shortest leaders.
    first = Window.partitionBy("leader", "shared").orderBy("shortest", "other")
    near = (pairs.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)
            .join(sets.select(F.col("leader").alias("other"), "members"), "other").select("leader", "shared", F.inline("members")))
    short = Window.partitionBy("leader", "shared").orderBy("size", "Tconst")
    near = (near.withColumn("n", F.row_number().over(short)).filter(F.col("n") <= k + 1)
            .groupBy("leader").agg(F.collect_list(F.struct("shared", "size", "Tconst")).alias("near"))
            .join(sets.select("leader", "traits"), "leader").drop("leader"))
    near = broadcast_if_small(cat.stage(near, f"titles-near-{through}"), MAX_SETS)
    others = F.filter("near", lambda o: o["Tconst"] != F.col("Tconst"))
    scored = F.transform(others, lambda o: F.struct((-_similarity(o["shared"], F.col("size"), o["size"])).alias("minus"),
                                                    o["Tconst"].alias("similar_tconst")))
    best = titles.join(near, "traits").select("TitleKey", "Tconst", F.slice(F.array_sort(scored), 1, k).alias("best"))
    return cat.stage(best, f"best-through-{through}")


def _listed(best: DataFrame) -> DataFrame:
    """``Tconst, similar_tconst, similarity`` of all titles in the lists of :func:`_through_sets`."""
    return best.select("Tconst", F.inline("best")).select("Tconst", "similar_tconst", (-F.col("minus")).alias("similarity"))


def similar_titles(cat: Catalogue, k: int = 10, many: int = MANY_TITLES) -> DataFrame:
    """The ``k`` titles most like each title, best first; ties go to the smaller title id.

    Similarity is the number of people and genres two titles share, divided by the number at least one of them has.
    Titles that share nothing with any other have no rows.
    """
    people, titles = _traits(cat, many)
    by_genres = _through_sets(cat, titles, "genres", F.col("genres"), k)
    by_stars = _through_sets(cat, titles, "stars", F.concat("genres", "stars"), k)
    # A title with k similar ones by genre, or by people of many titles, needs no others that are less similar than those.
    least = (by_genres.union(by_stars).filter(F.size("best") == k).groupBy("TitleKey")
             .agg(F.max(-F.element_at("best", k)["minus"]).alias("least")))
    titles = titles.join(least, "TitleKey", "left").fillna(0.0, ["least"])
    # One shuffle by title serves both the pairs and the ranking.
    found = _through_people(people, titles).union(_listed(by_genres)).union(_listed(by_stars)).repartition("Tconst")
    # A pair met in several ways has its full similarity in one of them and a smaller one in the others.
    found = found.groupBy("Tconst", "similar_tconst").agg(F.max("similarity").alias("similarity"))
    best = Window.partitionBy("Tconst").orderBy(F.desc("similarity"), "similar_tconst")
    return (found.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= k)
            .select("Tconst", "position", "similar_tconst", "similarity"))
