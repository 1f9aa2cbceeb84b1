"""Expected results in plain Python, worked out row by row from collected tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import zip_longest
from statistics import mean


def _last(value):
    """Sorts ``None`` behind all values."""
    return (value is None, value)


def flat_games(apps) -> list[tuple]:
    """One row per developer and genre that share a position in an app's two lists."""
    rows = []
    for app in apps:
        if app.app_details is None or not app.app_details.success:
            continue
        data = app.app_details.data
        price, released = data and data.price_overview, data and data.release_date
        head = (app.appid, app.name_from_applist, *(data and getattr(data, n) for n in ("name", "type", "is_free")))
        head += (released and released.date, *(price and getattr(price, n) for n in ("final", "currency", "discount_percent")))
        head += tuple(data and getattr(data, n) for n in ("short_description", "website", "header_image"))
        genres = [g and g.description for g in (data and data.genres) or []]
        rows += [(*head, *pair) for pair in zip_longest((data and data.developers) or [], genres)]
    return rows


def flat_reviews(documents) -> list[tuple]:
    """One row per review of a successful fetch."""
    rows = []
    for document in documents:
        if document.review_data is None or document.review_data.success != 1:
            continue
        for r in document.review_data.reviews or []:
            written = None if r.timestamp_created is None else dt.datetime.fromtimestamp(r.timestamp_created)
            who = r.author
            hours = None if who is None or who.playtime_forever is None else who.playtime_forever / 60
            rows.append((document.appid, r.recommendationid, r.review, r.language, r.voted_up, r.votes_up, written,
                         who and who.steamid, hours, who and who.num_games_owned))
    return rows


def most_reviewed(games, reviews) -> list[tuple]:
    per_app, names = Counter(r[0] for r in reviews), Counter()
    for game in games:
        if per_app[game[0]]:
            names[game[2]] += per_app[game[0]]
    return sorted(names.items(), key=lambda x: (-x[1], _last(x[0])))[:20]


def genre_prices(games) -> list[tuple]:
    prices = defaultdict(list)
    for game in games:
        if game[6] is not None:
            prices[game[13]].append(game[6])
    return [(genre, mean(values)) for genre, values in prices.items()]


def free_and_paid(games) -> list[tuple]:
    apps = defaultdict(set)
    for game in games:
        apps[game[4]].add(game[0])
    return [("free_game" if free else "paid_game", len(ids)) for free, ids in apps.items()]


def deep_discounts(games) -> list[tuple]:
    return list({(g[2], g[8], g[6], g[7]) for g in games if g[8] is not None and g[8] > 50})


def top_developers(games) -> list[tuple]:
    return sorted(Counter(g[12] for g in games if g[12] is not None).items(), key=lambda x: (-x[1], x[0]))[:20]


def top_spenders(customers, orders, reviews, products, region, category) -> list[tuple]:
    spent, angry = {}, Counter()
    for order in orders:
        if order.total_amount is not None:
            spent[order.customer_id] = spent.get(order.customer_id, 0) + order.total_amount
    wanted = {p.product_id for p in products if p.category == category}
    for review in reviews:
        angry[review.customer_id] += review.rating == 1 and review.product_id in wanted
    rows = [(c.customer_name, c.region, spent.get(c.customer_id), angry[c.customer_id]) for c in customers if c.region == region]
    return sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), _last(r[0]), r[3]))[:10]


class Lookups:
    """Dimension keys of a built warehouse, found one by one."""

    def __init__(self, build, as_of: dt.date) -> None:
        self.as_of, self.customers = as_of, defaultdict(list)
        for c in build.dim_customer().collect():
            self.customers[c.user_id_NK].append(c)
        self.orders = self._keys(build.dim_order(), "order_id_NK", "order_key")
        self.products = self._keys(build.dim_product(), "product_id_NK", "product_key")
        self.places = self._keys(build.dim_location(), "address_hash_NK", "location_key")
        self.days = self._keys(build.dim_date(), "full_date", "date_key")

    @staticmethod
    def _keys(table, natural: str, key: str) -> dict:
        found = defaultdict(list)
        for row in table.collect():
            value = row[natural]
            found[bytes(value) if isinstance(value, bytearray) else value].append(row[key])
        return found

    @staticmethod
    def of(keys: dict, value) -> list:
        """All keys of a value, or one missing key."""
        value = bytes(value) if isinstance(value, bytearray) else value
        return (keys.get(value) if value is not None else None) or [None]

    def customer(self, user, moment) -> list:
        if user is None or moment is None:
            return [None]
        day = moment.date()
        return [c.customer_key for c in self.customers.get(user, []) if c.date_valid_from and c.date_valid_from <= day <= (c.date_valid_to or self.as_of)] or [None]

    def day(self, moment) -> list:
        return self.of(self.days, moment and moment.date())


def sales_facts(build, found: Lookups) -> list[tuple]:
    return [
        (order, customer, product, day, place, s.quantity, s.item_price, s.discount_amount)
        for s in build.stage_orders().collect()
        for order in found.of(found.orders, s.order_id)
        for customer in found.customer(s.user_id, s.order_timestamp)
        for product in found.of(found.products, s.product_id)
        for day in found.day(s.order_timestamp)
        for place in found.of(found.places, s.address_hash)
    ]


def payment_facts(build, found: Lookups) -> list[tuple]:
    return [
        (order, customer, day, p.payment_amount, p.discount_amount, p.payment_method)
        for p in build.stage_payments().collect()
        for order in found.of(found.orders, p.order_id)
        for customer in found.customer(p.user_id, p.payment_ts)
        for day in found.day(p.payment_ts)
    ]


def daily_sales(facts: list[tuple]) -> list[tuple]:
    """Quantity, revenue, orders, order value and customers per date, product and place."""
    groups = defaultdict(list)
    for f in facts:
        groups[f[3], f[2], f[4]].append(f)
    rows = []
    for key, own in groups.items():
        amounts = [f[5] * f[6] - f[7] for f in own if None not in f[5:8]]
        quantities = [f[5] for f in own if f[5] is not None]
        orders = len({f[0] for f in own} - {None})
        revenue = sum(amounts) if amounts else None
        rows.append((*key, sum(quantities) if quantities else None, revenue, orders,
                     revenue / orders if orders and amounts else None, len({f[1] for f in own} - {None})))
    return rows
