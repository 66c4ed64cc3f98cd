"""Sainte-Lague seat apportionment using built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.llm.documents import unnest_row, nest_row


def sainte_lague(
    parties_df: DataFrame,
    party: Column,
    votes: Column,
    total_seats: Column,
    election: Column,
) -> DataFrame:
    """Add ``seats`` by allocating each election's ``total_seats`` to the highest quotients ``votes / (2 * k - 1)``.

    ``parties_df`` has one row per ``election`` and ``party``. Ties are broken by ascending ``party``, and a party
    with no votes gets no seats.

    Seat counts are votes divided by a common divisor and rounded, so ``n`` parties have a total rounding error of at
    most ``n / 2``. This bound fixes most seats, leaving about four per party to rank regardless of ``total_seats``.
    """
    nested_df = nest_row(
        parties_df, party=party, votes=votes, house=total_seats, election=election
    )
    election_window = Window.partitionBy("election")
    vote_share = F.coalesce(
        F.try_divide("votes", F.sum("votes").over(election_window)), F.lit(0.0)
    )
    max_rounding_error = F.count("*").over(election_window) / 2
    bounds_df = nested_df.withColumns(
        {
            "certain": F.greatest(
                F.floor(vote_share * (F.col("house") - max_rounding_error) - 0.5),
                F.lit(0),
            ),
            "possible": F.ceil(
                vote_share * (F.col("house") + max_rounding_error) + 0.5
            ),
        }
    )
    candidates_df = bounds_df.withColumn(
        "open_seats", F.col("house") - F.sum("certain").over(election_window)
    )
    candidates_df = candidates_df.withColumn(
        "seat", F.explode(F.sequence(F.col("certain") + 1, "possible"))
    )
    rank = F.row_number().over(
        election_window.orderBy(
            F.desc(F.col("votes") / (2 * F.col("seat") - 1)), "party"
        )
    )
    candidates_df = candidates_df.withColumn(
        "won", (rank <= F.col("open_seats")) & (F.col("votes") > 0)
    )
    results_df = candidates_df.groupBy("election", "row", "certain").agg(
        F.count_if("won").alias("n_won")
    )
    return unnest_row(results_df, seats=F.col("certain") + F.col("n_won"))
