"""Four small synthetic CSV feeds that exercise every consolidation rule."""

FEEDS = {
    # T2 is duplicated, T3's payee is missing from the account details and T4 has a null payer.
    "payment_transactions": """\
payment_id,src_account_id,dest_account_id,payment_reference,amount,timestamp
T1,A,B,"rent, ""flat"" 4",10.5,2024-03-01 09:00:00
T2,B,C,loan,20,2024-03-01 10:00:00.25
T2,B,C,loan,20,2024-03-01 10:00:00.25
T3,C,X,N/A,-5.0,2024-03-02
T4,,A,"two
lines",12000000,2024-03-03T12:00:00
T5,A,A, self ,0.0,2024-03-04 13:00:00
""",
    # A's last row has the older opening date, and C's last row has a null date.
    "account_details": """\
account_id,opening_date
A,2022-01-01
B,2021-06-15
C,2020-02-02
A,2019-05-05
C,
""",
    # A's invalid flag 7 is ignored, B's flag is not downgraded, and the null key matches nothing.
    "external_risk_feed": """\
account_id,risk_flag
A,7
A,1
B,2
B,0
C,
C,high
X,1.0
,2
""",
    # T1 has two reports, T2's reports tie on date, T3 has a null report date, T4 has a null
    # fraud type and T9 has no matching payment.
    "historical_fraud_cases": """\
payment_id,fraud_type,fraud_reported_date
T1,mule,2024-05-01
T1,takeover,2024-04-01
T2,invoice,2024-04-10
T2,mule,2024-04-10
T3,mule,
T4,,2024-04-20
T9,takeover,2024-04-05
""",
}

EXPORT_HEADER = (
    "payment_id,src_account_id,dest_account_id,payment_reference,amount,timestamp,"
    "src_opening_date,dest_opening_date,src_risk_flag,dest_risk_flag,"
    "fraud_flag,fraud_type,fraud_reported_date\n"
)
EXPORT_RECORDS = """\
T1,A,B,"rent, ""flat"" 4",10.5,2024-03-01 09:00:00,2019-05-05,2021-06-15,1,2,True,mule,2024-05-01
T2,B,C,loan,20.0,2024-03-01 10:00:00.250000,2021-06-15,,2,0,True,mule,2024-04-10
T2,B,C,loan,20.0,2024-03-01 10:00:00.250000,2021-06-15,,2,0,True,mule,2024-04-10
T3,C,X,,-5.0,2024-03-02 00:00:00,,,0,1,True,mule,
T4,,A,"two
lines",12000000.0,2024-03-03 12:00:00,,2019-05-05,0,1,True,,2024-04-20
T5,A,A, self ,0.0,2024-03-04 13:00:00,2019-05-05,2019-05-05,1,1,False,,
"""


def read_exported_records(export_dir) -> str:
    """Check each part file's header and return the exported records in file order."""
    parts = [
        part.read_bytes().decode() for part in sorted(export_dir.glob("part-*.csv"))
    ]
    assert parts and all(part.startswith(EXPORT_HEADER) for part in parts)
    return "".join(part.removeprefix(EXPORT_HEADER) for part in parts)
