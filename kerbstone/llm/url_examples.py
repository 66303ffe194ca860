"""A small labelled seed dataset to bootstrap a URL model until reviewed URLs are available.

The URLs are synthetic and use the reserved example domains. Allowed and blocked sites share the
same subdomains, TLDs and generic paths, so those features carry no signal. Other paths contain
topic keywords, which can get a page blocked on any site.
"""

from __future__ import annotations

from itertools import product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Words typical of gambling, pharmacy, adult, advertising and scam sites.
BLOCKED_WORDS = """
    casino poker slots jackpot roulette bets betting lotto win bonus
    pills viagra cialis meds steroids cheap replica
    adult porn xxx sex escort nude camgirls
    ads adserver track tracker clicks popunder banner
    spam linkfarm farm free prize payday warez keygen phish
""".split()

ALLOWED_WORDS = """
    news daily herald times journal weather science nature history theory
    library museum archive university school education research dictionary encyclopedia
    health kitchen garden travel northern southern mountain station theatre
    software python manual questions community foundation national council
    english deutsch zeitung bibliothek noticias ciencia recettes histoire
    mathematics thinking authors fiction tables shelter together other
""".split()

SUBDOMAINS = ("", "www.", "m.", "blog.")
TOP_LEVEL_DOMAINS = ("com", "org", "net")
PATH_TEMPLATES = (
    "/",
    "/en/{}",
    "/de/{}/",
    "/fr/{}.html",
    "/es/{}",
    "/page/{}",
    "/index.html",
)


def build_seed_examples(spark: SparkSession) -> DataFrame:
    """Generate about 3,000 examples with `url`, `blocked` and `site` (the site's main keyword).

    Half of the sites are benign with random names, so the model doesn't penalize unseen names.
    """
    rng, letters = Random(0), "".join(ALLOWED_WORDS)
    random_words = [
        "".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(90)
    ]
    rows = []
    for blocked, words in (
        (True, BLOCKED_WORDS),
        (False, ALLOWED_WORDS),
        (False, random_words),
    ):
        for word, subdomain, tld in product(words, SUBDOMAINS, TOP_LEVEL_DOMAINS):
            affix = rng.choice(words)
            path = rng.choice(PATH_TEMPLATES).format(rng.randrange(10**5))
            site = rng.choice(
                (word, f"{word}-{affix}", f"{affix}-{word}", f"{affix}{word}")
            )
            base_url = f"https://{subdomain}{site}.example.{tld}"
            rows.append({"url": base_url + path, "blocked": blocked, "site": word})
            if not blocked:
                topic_words = rng.choice((BLOCKED_WORDS, ALLOWED_WORDS, random_words))
                path = rng.choice("/-").join(rng.sample(topic_words, 3))
                is_path_blocked = topic_words is BLOCKED_WORDS
                rows.append(
                    {
                        "url": f"{base_url}/{path}",
                        "blocked": is_path_blocked,
                        "site": word,
                    }
                )
    return spark.createDataFrame(pa.Table.from_pylist(rows))
