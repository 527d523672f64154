"""URL filter: fixed rules first, then a logistic scorer on character n-grams of host and path."""

from __future__ import annotations

import string
from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sockmetrics.llm.linear import Rows, fit_logistic, sigmoid

#: Domain rules as (verdict, host and path).
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Training table: made-up hosts after the naming habits of unwanted and of ordinary sites.
BLOCKED_HOSTS = """
casino-bonus.example casino-royal.example best-casino.example online-poker.example sport-bets.example bets-and-odds.example
slots-jackpot.example discount-pills.example buy-pills.example viagra-shop.example rx-pharmacy.example adult-dating.example
adult-cams.example xxx-tube.example hot-porn.example sex-chat.example banner-ads.example track-ads.example ad-click.example
popup-ads.example spam-site.example link-farm.example seo-spam.example spam-mail.example malware-host.example
free-warez.example crack-keygen.example phish-login.example payday-loan.example win-prize.example replica-watches.example
get-rich-fast.example
""".split()
ALLOWED_HOSTS = """
news.example garden.example university.example library.example docs.example recipes.example museum.example weather.example
cityhall.example wiki.example times.example cycling.example school.example theatre.example river-trust.example
science.example bookshop.example tionland.example therand.example entiver.example northern.example threads.example
hospital.example farmers-market.example orchestra.example railway.example charity.example astronomy.example
parliament.example harbour.example music-school.example old-town.example
""".split()
#: Hosts that say nothing; they stand under unwanted and under ordinary paths, so that only the path decides.
NEUTRAL_HOSTS = "site.example pages.example my-home.example web4.example online.example portal.example".split()
BLOCKED_PATHS = """
/casino/ /casino/bonus /games/online-casino.html /poker/free-chips /free-bets /betting/odds-today /sports-betting/ /slots/jackpot
/cheap-pills /buy/viagra-online /pharmacy/no-prescription /rx/cialis /porn/ /hot-porn/video1 /xxx/tube /xxx-videos /adult/cams
/adult-chat /sex/ /sex-chat/live /escorts/ /nude-girls /ads/click /adclick/track /popup/ads.js /spam/links /warez/ /download/crack-keygen
/free-warez/serials /malware/payload.exe /phishing/login-verify /payday-loans/apply /win-prize/claim /claim-your-prize /replica-watches
/get-rich-fast
""".split()
ALLOWED_PATHS = """
/ /about /contact.html /en/1234 /de/77/ /fr/980.html /es/5 /news/2021/04/elections /articles/history-of-bread /recipes/soup /wiki/Astronomy
/library/opening-hours /blog/my-garden /docs/install.html /products/chairs /shop/books /weather/today /school/lessons /science/oceans
/travel/by-train /music/concerts /health/vaccines /sports/football-results /games/chess /download/manual.pdf /search /images/map.png
/account/login /help/faq /museum/tickets /free-entry /free-software/ /today/live /videos/lecture1 /address/ /middlesex/ /essex/schools
""".split()
#: Every other host of the training table stands under each of these, so that neither decides.
PREFIXES, PATHS = ("", "www.", "m.", "blog."), ("/", "/en/1234", "/de/77/", "/fr/980.html", "/es/5")

BUCKETS = 1 << 16
#: Log odds that a URL is unwanted before its n-grams are seen; most are not.
PRIOR = -3.0
LENGTHS = (3, 4, 5)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of a URL; both empty for null or without ``://``."""
    after = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, after, 1), string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(url, after, 2)


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule whose host is the URL's or a parent domain of it, and whose path begins the URL's."""
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def features(host: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of host and path, each marked with its side; those of a side weigh 1 in sum of squares."""
    found, weights = [], []
    for side, part in (("h", f"^{host}$"), ("p", f"^{path}$")):
        grams = {side + part[i: i + n] for n in LENGTHS for i in range(len(part) - n + 1)}
        found.append(np.array(sorted({crc32(g.encode("utf-8", "replace")) % BUCKETS for g in grams}), np.int64))
        weights.append(np.full(len(found[-1]), max(len(found[-1]), 1) ** -0.5))
    return np.concatenate(found), np.concatenate(weights)


def fit(blocked: Sequence[str] = BLOCKED_HOSTS, allowed: Sequence[str] = ALLOWED_HOSTS) -> tuple[np.ndarray, float]:
    """Weights and bias of the scorer from hosts to block and to allow, and from paths of either kind."""
    urls = [(prefix + host, path) for host in [*blocked, *allowed] for prefix in PREFIXES for path in PATHS]
    targets = np.repeat([1.0, 0.0], np.array([len(blocked), len(allowed)]) * len(PREFIXES) * len(PATHS))
    urls += [(host, path) for host in NEUTRAL_HOSTS for path in [*BLOCKED_PATHS, *ALLOWED_PATHS]]
    targets = np.append(targets, ([1.0] * len(BLOCKED_PATHS) + [0.0] * len(ALLOWED_PATHS)) * len(NEUTRAL_HOSTS))
    found, values = zip(*[features(*url) for url in urls])
    return fit_logistic(Rows(np.array([*map(len, found)]), np.concatenate(found), np.concatenate(values)), targets, BUCKETS, PRIOR)


def with_verdict(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, model: tuple[np.ndarray, float] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (allow or block) and ``score``.

    ``score`` is the scorer's probability that the URL is unwanted; it decides
    where no rule does.
    """
    weights, bias = model or fit()
    shared = pages.sparkSession.sparkContext.broadcast((weights.astype(np.float32), bias))  # 256 KB

    @F.pandas_udf("double")
    def score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        weights, bias = shared.value

        def one(host: str, path: str) -> float:
            found, values = features(host, path)
            return float(sigmoid(weights[found] @ values + bias))

        return pd.Series([one(h, p) for h, p in zip(hosts, paths)], dtype=float)

    host, path = host_and_path(F.col("url"))
    verdicts = F.create_map(*[F.lit(x) for verdict, rule in rules for x in (rule, verdict)]) if rules else F.create_map().cast("map<string,string>")
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumns({"rule": rule_of(F.col("host"), F.col("path"), rules), "score": score("host", "path")})
        .withColumn("verdict", F.coalesce(F.try_element_at(verdicts, F.col("rule")), F.when(F.col("score") >= 0.5, "block").otherwise("allow")))
    )
