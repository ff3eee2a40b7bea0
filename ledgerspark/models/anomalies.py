"""Anomaly scores for postings, relative to their debit and credit accounts.

Each account has one profile of amounts, counterparties and timing as a payer, and another as a payee. Each leg
is scored against the account's *other* legs (leave-one-out), so an outlier cannot bias its own baseline.
Account profiles are smoothed towards the ledger account profile, which is in turn smoothed towards the
bank-wide profile, so an account with few postings is scored mostly against its peer group.
"""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.money import to_rub
from ledgerspark.marts.books import Books
from ledgerspark.marts.rates import account_currencies, with_leg_rate
from ledgerspark.operators.skew import (
    LookupJoin,
    get_hot_key_threshold,
    join_lookup,
    build_salt_count_expr,
)
from ledgerspark.runtime import count_input_rows
from ledgerspark.schema import STAMPED_POSTINGS
from ledgerspark.staging import materialize

# Weight of the prior when smoothing a profile, as a pseudo-count of postings.
_PRIOR_POSTINGS = 5
_LEGS = ("debet", "credit")
_PAIR_KEYS = ["debet_account_rk", "credit_account_rk"]
_HAS_PAIR_KEYS = " AND ".join(f"{key} IS NOT NULL" for key in _PAIR_KEYS)
_PEER_GROUP_KEYS = ["ledger_account", "leg"]

# Features are integers so that their sums, and therefore the scores, do not depend on row order.
# ``size`` is the log of the rouble amount scaled by 100; ``minute`` is the minute of day the posting arrived.
# Null, zero and negative amounts have a null size; they are flagged as ``irregular`` and scored by rarity.
_FEATURE_EXPRS = {
    "size": "CAST(100 * log1p(IF({leg}_rub > 0, {leg}_rub, NULL)) AS bigint)",
    "minute": "CAST(60 * hour(received_at) + minute(received_at) AS bigint)",
    "irregular": "CAST(({leg}_rub > 0) IS NOT TRUE AS bigint)",
    "weekend": "CAST(weekday(oper_date) >= 5 AS bigint)",
    "late": "CAST(CAST(received_at AS date) > oper_date AS bigint)",
}
_MIN_STDDEV = {"size": 25, "minute": 30}
# Maps each profile sum column to the feature whose count is its denominator.
_SUMS = {f"{name}_sum": name for name in _FEATURE_EXPRS} | {
    f"{name}_squares": name for name in _MIN_STDDEV
}
_MOMENTS = {
    **{f"{feature}_n": f"count({feature})" for feature in _FEATURE_EXPRS},
    **{f"{feature}_sum": f"coalesce(sum({feature}), 0)" for feature in _FEATURE_EXPRS},
    **{
        f"{feature}_squares": f"coalesce(sum({feature} * {feature}), 0)"
        for feature in _MIN_STDDEV
    },
}


def score_postings(books: Books) -> DataFrame:
    """Return all postings with an anomaly ``score``, its three components and the largest one as ``main_reason``.

    Scores measure surprisal in nats: each additional point means e times less likely. Each component is the
    maximum across the debit and credit legs.
    """
    leg_joins, pair_salts = _plan_lookup_joins(books.postings)
    currencies = materialize(account_currencies(books.snapshots))

    def add_rate(df: DataFrame, leg: str) -> DataFrame:
        leg_currencies = currencies.toDF(f"{leg}_account_rk", f"{leg}_currency_rk")
        with_rates = with_leg_rate(
            leg_joins[leg].join(df, leg_currencies),
            books.rates,
            books.posting_days,
            leg,
        )
        return with_rates.drop(f"{leg}_currency_rk")

    with_counts = _with_pair_counts(books.postings, leg_joins["debet"], pair_salts)
    debits = materialize(
        add_rate(with_counts, "debet").drop(leg_joins["debet"].salt), compression="zstd"
    )
    credits = add_rate(_repartition_by_account(debits, leg_joins["credit"]), "credit")
    profiles, priors = _build_account_profiles(
        books, {"debet": debits, "credit": credits}
    )

    scored = debits
    for leg in _LEGS:
        # All lookups for a leg share one shuffle; only its three scores and its rate are passed downstream.
        scored = _repartition_by_account(scored, leg_joins[leg])
        if f"{leg}_rate" not in scored.columns:
            scored = add_rate(scored, leg)
        leg_profiles = profiles.where(f"leg = '{leg}'").withColumnRenamed(
            "account_rk", f"{leg}_account_rk"
        )
        with_profiles = join_lookup(
            leg_joins[leg].join(scored, leg_profiles), priors, _PEER_GROUP_KEYS
        )
        scored = _with_leg_features(with_profiles, leg).selectExpr(
            *scored.drop(leg_joins[leg].salt).columns,
            f"{_deviation_score_expr('size')} + {_rarity_score_expr('irregular')} AS {leg}_amount_score",
            # A counterparty scores above zero only if it is less frequent than the account's average counterparty.
            f"IF({_HAS_PAIR_KEYS}, greatest(usual_familiarity - ln(pair_postings), 0D), 0D) AS {leg}_counterparty_score",
            f"{_deviation_score_expr('minute')} + {_rarity_score_expr('weekend')} + {_rarity_score_expr('late')} AS {leg}_timing_score",
        )
    score_columns = (
        f"{component}_score" for component in ("amount", "counterparty", "timing")
    )
    max_score_exprs = (
        f"greatest(debet_{column}, credit_{column}) AS {column}"
        for column in score_columns
    )
    return scored.selectExpr(
        *STAMPED_POSTINGS.columns, *map(_rub_amount_expr, _LEGS), *max_score_exprs
    ).selectExpr(
        "*",
        "amount_score + counterparty_score + timing_score AS score",
        """CASE greatest(amount_score, counterparty_score, timing_score)
            WHEN amount_score THEN 'amount' WHEN counterparty_score THEN 'counterparty' ELSE 'timing'
        END AS main_reason""",
    )


def _plan_lookup_joins(postings: DataFrame) -> tuple[dict[str, LookupJoin], str | None]:
    """Return a join plan per leg and the salt count expression for hot account pairs, if any.

    The plans are for per-account lookup tables, which grow with the ledger.
    """
    row_count = count_input_rows(postings)
    may_be_skewed = row_count is None or row_count >= get_hot_key_threshold(postings)

    def get_salts(*keys: str) -> str | None:
        return build_salt_count_expr(postings, keys) if may_be_skewed else None

    return {
        leg: LookupJoin((key,), salts=get_salts(key))
        for leg, key in zip(_LEGS, _PAIR_KEYS)
    }, get_salts(*_PAIR_KEYS)


def _repartition_by_account(postings: DataFrame, account_join: LookupJoin) -> DataFrame:
    return account_join.salted(postings).repartition(*account_join.join_keys)


def _with_pair_counts(
    postings: DataFrame, payer_join: LookupJoin, pair_salts: str | None
) -> DataFrame:
    """Repartition postings by payer and add ``pair_postings``, the posting count for each payer-payee pair.

    Hot payers are salted by payee so that each pair stays in one partition. Hot pairs are themselves spread
    across partitions, so their counts are pre-aggregated and broadcast.
    """
    is_hot_pair = f"{pair_salts} > 1" if pair_salts else "false"
    df = postings
    if payer_join.salts:
        salt_source = (
            f"IF({is_hot_pair}, spark_partition_id(), xxhash64(credit_account_rk))"
        )
        df = df.selectExpr(
            "*", f"pmod({salt_source}, {payer_join.salts}) AS {payer_join.salt}"
        )
    count_expr = f"count(1) OVER (PARTITION BY {', '.join(payer_join.join_keys)}, credit_account_rk)"
    pair_expr = f"struct({', '.join(_PAIR_KEYS)}) AS pair"
    counted = _repartition_by_account(df, payer_join).selectExpr(
        "*", f"{count_expr} AS together"
    )
    total = "together"
    if pair_salts:
        hot_pair_counts = (
            postings.where(is_hot_pair)
            .groupBy(*exprs(pair_expr))
            .agg(*exprs("count(1) AS in_all"))
        )
        counted = counted.selectExpr("*", pair_expr).join(
            hot_pair_counts.hint("broadcast"), "pair", "left"
        )
        total = "coalesce(in_all, together)"
    return counted.selectExpr(*df.columns, f"{total} AS pair_postings")


def _rub_amount_expr(leg: str) -> str:
    return f"{to_rub(f'{leg}_amount', f'{leg}_rate')} AS {leg}_rub"


def _with_leg_features(postings: DataFrame, leg: str) -> DataFrame:
    feature_exprs = (
        f"{sql.format(leg=leg)} AS {feature}" for feature, sql in _FEATURE_EXPRS.items()
    )
    return postings.selectExpr("*", _rub_amount_expr(leg)).selectExpr(
        "*", *feature_exprs
    )


def _build_account_profiles(
    books: Books, postings_by_leg: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the account profiles and their peer group priors.

    Profiles hold feature moments and mean log counterparty frequency per account and leg. Priors hold ``prior_``
    means per ledger account and leg. ``postings_by_leg`` maps each leg to the postings with that leg's rate.
    """
    familiarity = (
        "sum(floor(1000 * ln(pair_postings))) / (1000D * count(1)) AS usual_familiarity"
    )
    ledger_accounts = books.accounts.rows.groupBy("account_rk").agg(
        *exprs(f"max_by(ledger_account, {books.accounts.start}) AS ledger_account")
    )
    payer_profiles, payee_profiles = (
        _with_leg_features(postings_by_leg[leg], leg)
        .groupBy(*exprs(f"{leg}_account_rk AS account_rk"))
        .agg(
            *exprs(
                f"'{leg}' AS leg",
                *(f"{sql} AS {name}" for name, sql in _MOMENTS.items()),
                familiarity,
            )
        )
        for leg in _LEGS
    )
    profiles = materialize(
        payer_profiles.unionByName(payee_profiles)
        .where("account_rk IS NOT NULL")
        .join(ledger_accounts, "account_rk", "left")
        .fillna({"ledger_account": ""})
    )

    bank_means = profiles.selectExpr(
        *(
            f"sum({name}) / greatest(sum({feature}_n), 1)"
            for name, feature in _SUMS.items()
        )
    ).first()
    prior_exprs = (
        f"(sum({name}) + {_PRIOR_POSTINGS * (bank_mean or 0)}D) / (sum({feature}_n) + {_PRIOR_POSTINGS}) AS prior_{name}"
        for (name, feature), bank_mean in zip(_SUMS.items(), bank_means)
    )
    return profiles, materialize(
        profiles.groupBy(*_PEER_GROUP_KEYS).agg(*exprs(*prior_exprs))
    )


def _smoothed_mean_expr(feature: str, moment: str, row_value: str) -> str:
    """Build SQL for an account's leave-one-out mean of a moment, smoothed towards the ledger account prior."""
    name = f"{feature}_{moment}"
    return f"(({name} - {row_value} + {_PRIOR_POSTINGS} * prior_{name}) / ({feature}_n - 1 + {_PRIOR_POSTINGS}))"


def _deviation_score_expr(feature: str) -> str:
    """Build SQL for a feature's Gaussian deviation score (half the squared z-score), or 0 if the value is null."""
    mean = _smoothed_mean_expr(feature, "sum", feature)
    variance = f"{_smoothed_mean_expr(feature, 'squares', f'{feature} * {feature}')} - pow({mean}, 2)"
    return f"coalesce(pow({feature} - {mean}, 2) / (2 * greatest({variance}, {_MIN_STDDEV[feature] ** 2})), 0D)"


def _rarity_score_expr(feature: str) -> str:
    """Build SQL for the negative log probability of a flag being set, or 0 if it is not set."""
    return (
        f"IF({feature} = 1, -log({_smoothed_mean_expr(feature, 'sum', feature)}), 0D)"
    )
