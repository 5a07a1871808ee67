"""Three small datasets on which results stated for the business rules hold.

The results fix the bank's amounts, types and statuses, the shop's prices,
quantities, statuses and links, and the patients' cities and risk levels. All
else, from names and dates to the clinic's appointments and their events, is
invented for the test.
"""

from decimal import Decimal as D

# Seven appointments, each booked and then either attended or called off.
_ENDS = ["checked_in", "cancelled", "checked_in", "no_show", "checked_in", "cancelled", "checked_in"]

CLINIC = {
    "patients": [
        (1, "Patient Un", 1951, "Lille", "low"), (2, "Patient Deux", 1984, "Lyon", "high"),
        (3, "Patient Trois", None, "Lille", None), (4, "Patient Quatre", 2010, "Nantes", "medium"),
        (5, "Patient Cinq", 1999, None, "high"), (6, "Patient Six", 1963, "Lyon", "low"),
    ],
    "practitioners": [(n, f"Dr. {name}", "dermatologie") for n, name in enumerate(("Alpha", "Beta", "Gamma"), 1)],
    "appointments": [
        (n, n % 6 + 1, n % 3 + 1, f"2024-03-{10 + n} 17:45",
         {"checked_in": "completed"}.get(end, end), "consultation") for n, end in enumerate(_ENDS, 1)],
    "appointment_events": [
        event for n, end in enumerate(_ENDS, 1) for event in (
            (2 * n - 1, n, "created", f"2024-02-{10 + n} 07:20", "accueil"),
            (2 * n, n, end, f"2024-03-{10 + n} 17:40", None))],
}

BANK = {
    "accounts": [
        (1, "Titulaire Un", "courant", "2019-09-30"),
        (2, "Titulaire Deux", "courant", "2019-09-30"),
        (3, "Titulaire Trois", "épargne", "2019-09-30"),
    ],
    "merchants": [
        (1, "Commerce Un", "librairie"), (2, "Commerce Deux", "jardinage"),
        (3, "Commerce Trois", "musique"), (4, "Commerce Quatre", "sport"),
    ],
    "bank_transactions": [
        (1, 1, None, D("2500.00"), "credit", "2023-02-08", "completed"),
        (2, 1, 1, D("-82.40"), "debit", "2023-03-15", "completed"),
        (3, 1, 4, D("-12.50"), "debit", "2023-04-22", "completed"),
        (4, 1, 3, D("-499.00"), "debit", "2023-05-01", "completed"),
        (5, 2, None, D("1800.00"), "credit", "2023-06-08", "completed"),
        (6, 2, 2, D("-55.00"), "debit", "2023-07-15", "completed"),
        (7, 2, 1, D("-120.30"), "debit", "2023-08-22", "pending"),
        (8, 3, None, D("-300.00"), "transfer", "2023-11-11", "completed"),
        (9, 3, None, D("300.00"), "transfer", "2023-11-11", "completed"),
        (10, 3, 3, D("-89.90"), "debit", "2023-09-01", "failed"),
    ],
}

SHOP = {
    "categories": [
        (1, "Catégorie Un", None), (2, "Catégorie Deux", 1), (3, "Catégorie Trois", 1),
        (4, "Catégorie Quatre", None), (5, "Catégorie Cinq", 4),
    ],
    "customers": [
        (1, "Client Un", "un@example.test", "CH", "2023-10-08"),
        (2, "Client Deux", None, "CH", "2023-11-15"),
        (3, "Client Trois", "trois@example.test", "CH", "2023-12-22"),
        (4, "Client Quatre", "quatre@example.test", "CH", "2023-01-01"),
        (5, "Client Cinq", None, "CH", "2023-02-08"),
        (6, "Client Six", "six@example.test", "CH", "2023-03-15"),
        (7, "Client Sept", "sept@example.test", "CH", "2023-04-22"),
    ],
    "products": [
        (1, "Produit un", 2, D("1299.00"), 1),
        (2, "Produit deux", 2, D("999.00"), 1),
        (3, "Produit trois", 3, D("89.90"), 1),
        (4, "Produit quatre", 3, D("49.90"), 1),
        (5, "Élément cinq", 3, D("279.00"), 0),
        (6, "Produit six", 5, D("199.00"), 1),
        (7, "Produit sept", 5, D("39.90"), 1),
        (8, "Produit huit", 5, D("59.90"), 0),
    ],
    "shop_orders": [
        (1, 1, "2023-05-01", "paid", "web"), (2, 1, "2023-06-08", "shipped", "web"),
        (3, 2, "2023-07-15", "paid", "web"), (4, 3, "2023-08-22", "cancelled", "web"),
        (5, 4, "2023-09-01", "paid", "web"), (6, 5, "2023-10-08", "pending", "web"),
        (7, 1, "2023-11-15", "paid", "web"), (8, 6, "2023-12-22", "shipped", "web"),
    ],
    "order_items": [
        (1, 1, 1, 1, D("1299.00")), (2, 1, 3, 2, D("89.90")), (3, 1, 4, 1, D("49.90")),
        (4, 2, 2, 1, D("999.00")), (5, 3, 6, 1, D("199.00")), (6, 3, 7, 3, D("39.90")),
        (7, 4, 3, 1, D("79.90")), (8, 5, 1, 2, D("1249.00")), (9, 5, 4, 2, D("49.90")),
        (10, 6, 7, 1, D("39.90")), (11, 7, 3, 1, D("89.90")), (12, 7, 4, 3, D("44.90")),
        (13, 8, 6, 1, D("199.00")), (14, 8, 7, 2, D("39.90")), (15, 8, 5, 1, D("259.00")),
    ],
}
