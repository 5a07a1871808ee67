"""Small hand-made tables with the odd rows each rule needs.

All names, amounts and dates below are invented for the tests.
"""

import os
from decimal import Decimal as D

from grainline.datasets import TABLES
from grainline.sources.tables import insert_rows

SHOP = {
    "categories": [
        (1, "Maison", None), (2, "Cuisine", 1), (3, "Couteaux", 2),      # three levels
        (4, "Jardin", None), (5, "Outils", 4),
        (6, "Perdue", 99),                                               # parent does not exist
        (7, "Boucle A", 8), (8, "Boucle B", 7),                          # a cycle
    ],
    "customers": [
        (1, "Ana", "ana@example.test", "FR", "2023-01-10"),
        (2, "Ben", None, "FR", "2023-02-30"),                            # impossible date
        (2, "BEN", None, "FR", "2023-02-01"),                            # same id, other name
        (3, "Cleo", "cleo@example.test", "BE", "2023-03-05"),           # never orders
        (3, "Cleo", "cleo@example.test", "BE", "2023-03-05"),           # exact repeat
    ],
    "products": [
        (1, "câble", 3, D("5.00"), 1), (2, "Étau", 5, D("40.00"), 0),
        (3, "Zèbre", 6, D("12.50"), 1), (4, "bol", 7, D("3.00"), 1),
        (5, " pelle", 5, D("9.99"), 1),                                  # never ordered
    ],
    "shop_orders": [
        (10, 1, "2024-01-05", "paid", "web"), (10, 1, "2024-01-05", "paid", "web"),
        (11, 2, "2024-01-06", "cancelled", "store"),
        (12, 1, "20240107", "PAID", None),                               # malformed date, odd status
        (13, 9, "2024-02-01", "pending", "mobile"),                      # unknown customer
        (14, 1, "2024-02-02", "shipped", "web"),                         # no lines
    ],
    "order_items": [
        (100, 10, 1, 2, D("5.00")), (100, 10, 1, 2, D("5.00")),          # exact repeat
        (101, 10, 2, 1, D("35.00")),                                     # inactive, off catalogue
        (102, 11, 1, 3, D("4.50")), (102, 11, 1, 4, D("4.50")),          # correction of a line
        (103, 12, 3, 1, None),                                           # no price
        (104, 13, 4, 0, D("3.00")), (105, 13, 4, -1, D("3.00")),         # zero and negative
        (106, 99, 1, 1, D("5.00")),                                      # unknown order
        (107, 10, 42, 1, D("1.00")),                                     # unknown product
    ],
}


def write_tables(spark, folder, tables):
    for name, rows in tables.items():
        insert_rows(spark, TABLES[name], rows, os.path.join(folder, f"{name}.parquet"))
    return folder

BANK = {
    "accounts": [(1, "Dana", "courant", "2020-05-01"), (2, "Eli", "épargne", "2021-06-01"),
                 (3, "Fay", "Épargne", "2022-07-01")],                    # odd type spelling
    "merchants": [(1, "Fournil", "alimentation"), (2, "PHARMA ", "Santé"), (3, "Soins", "santé")],
    "bank_transactions": [
        (1, 1, None, D("1000.00"), "credit", "2024-03-01", "completed"),
        (2, 1, 1, D("-20.00"), "debit", "2024-03-02", "completed"),
        (2, 1, 1, D("-20.00"), "debit", "2024-03-02", "completed"),       # exact repeat
        (3, 1, 2, D("15.00"), "debit", "2024-03-02", "completed"),        # refund at a merchant
        (4, 1, None, D("-50.00"), "transfer", "2024-03-03", "completed"),
        (5, 1, None, D("50.00"), "transfer", "2024-03-03", "completed"),
        (6, 1, None, D("-50.00"), "transfer", "2024-03-03", "completed"), # equal transfer again
        (7, 1, None, D("50.00"), "transfer", "2024-03-03", "completed"),
        (8, 1, None, D("-50.00"), "transfer", "2024-03-03", "pending"),   # leg with no counterpart
        (9, 2, 3, D("-7.25"), "debit", "2024-04-30", "COMPLETED"),        # not exactly completed
        (10, 2, 9, D("-3.00"), "debit", "2024-05-01", "completed"),       # unknown merchant
        (11, 2, None, D("0.00"), "credit", "2024-05-02", "completed"),    # zero amount
        (12, 1, None, D("100.00"), "credit", "2024-02-28", "completed"),  # back-dated, late
        (13, 2, None, D("5.00"), "credit", "2024-02-30", "completed"),    # impossible date
    ],
}

CLINIC = {
    "patients": [
        (1, "Gus", 1980, "valmont", "high"), (2, "Hana", None, "Valmont", "High"),
        (3, "Ivo", 1975, "VALMONT", None), (4, "Jo", 1990, "Évrane", "low"),
        (5, "Kim", 1985, None, "medium"), (6, "Lou", 2000, " valmont", ""),
        (7, "Max", 1970, "évrane", "low"),
    ],
    "practitioners": [(1, "Dr Nox", "téléconsultation"), (2, "Dr Orla", "cardiologie"),
                      (3, "Dr Pim", "pédiatrie")],                        # no appointments
    "appointments": [
        (1, 1, 1, "2024-06-02 09:30", "completed", "consultation"),       # a Sunday
        (2, 1, 1, "2024-06-03 23:59", "no_show", "follow_up"),
        (3, 2, 2, "2024-06-04T10:00", "cancelled", "first_visit"),        # unreadable
        (4, 3, 1, "2024-06-05 10:00", "scheduled", "consultation"),
        (5, 9, 2, "2024-02-29 08:00", None, "consultation"),              # unknown patient, null status
        (6, 2, 1, "2024-06-06 24:00", "Completed", "follow_up"),          # hour 24
    ],
    "appointment_events": [
        (1, 1, "created", "2024-05-20 08:00", None),
        (2, 1, "checked_in", "2024-06-02 09:25", "accueil"),
        (3, 1, "confirmed", "2024-06-02 09:25", "system"),               # tie: checked_in wins
        (4, 2, "created", "2024-05-21 08:00", None),
        (5, 2, "no_show", "2024-06-04 00:10", " system"),
        (None, 2, "confirmed", "2024-05-22 08:00", None),                # arrived without id
        (6, 4, "created", "2024-06-10 08:00", None),                     # created after schedule
        (6, 4, "created", "2024-06-10 08:00", None),                     # exact repeat
        (7, 4, "cancelled", "2024-06-11 8:00", "accueil"),               # unreadable time
        (8, 5, "created", "2024-02-01 10:00", None),
        (9, 5, "reopened", "2024-02-01 10:00", "Accueil"),               # unknown type at a tie
        (10, 77, "created", "2024-01-01 00:00", None),                   # unknown appointment
    ],
}
