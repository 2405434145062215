"""Loan schema, column groups and application form validation rules."""

from typing import NamedTuple


class LoanField(NamedTuple):
    """A loan column: its name in tables, its name in CSV and JSON, and its Spark type."""

    name: str
    wire_name: str
    kind: str


# Loan columns, in source file order.
LOAN_FIELDS = (
    LoanField("loan_id", "LoanID", "string"),
    LoanField("age", "Age", "int"),
    LoanField("income", "Income", "int"),
    LoanField("loan_amount", "LoanAmount", "int"),
    LoanField("credit_score", "CreditScore", "int"),
    LoanField("months_employed", "MonthsEmployed", "int"),
    LoanField("num_credit_lines", "NumCreditLines", "int"),
    LoanField("interest_rate", "InterestRate", "double"),
    LoanField("loan_term", "LoanTerm", "int"),
    LoanField("dti_ratio", "DTIRatio", "double"),
    LoanField("education", "Education", "string"),
    LoanField("employment_type", "EmploymentType", "string"),
    LoanField("marital_status", "MaritalStatus", "string"),
    LoanField("has_mortgage", "HasMortgage", "string"),
    LoanField("has_dependents", "HasDependents", "string"),
    LoanField("loan_purpose", "LoanPurpose", "string"),
    LoanField("has_cosigner", "HasCoSigner", "string"),
    LoanField("defaulted", "Default", "int"),
)

LABEL = "defaulted"
UNKNOWN = "Unknown"

LOAN_COLUMNS = tuple(field.name for field in LOAN_FIELDS)
WIRE_NAMES = {field.name: field.wire_name for field in LOAN_FIELDS}
CSV_HEADER = ",".join(WIRE_NAMES.values())

NUMERICS = tuple(f.name for f in LOAN_FIELDS if f.kind != "string" and f.name != LABEL)
CATEGORICALS = tuple(
    f.name for f in LOAN_FIELDS if f.kind == "string" and f.name != "loan_id"
)

# Numeric columns that the analysis median-imputes, scales and checks for outliers.
MAIN_NUMERICS = ("age", "income", "loan_amount", "credit_score", "months_employed")

# The silver layer rejects loans missing any of these and mean-imputes the other numeric columns.
REQUIRED_NUMERICS = ("age", "loan_amount", "credit_score")
MEAN_FILLED_NUMERICS = tuple(name for name in NUMERICS if name not in REQUIRED_NUMERICS)

# Inclusive (min, max) bounds for the application form's numeric fields.
FORM_LIMITS = {
    "age": (18, 100),
    "income": (1000, 100000),
    "loan_amount": (500, 50000),
    "credit_score": (300, 850),
    "months_employed": (0, 600),
    "num_credit_lines": (1, 20),
    "interest_rate": (0, 30),
    "loan_term": (6, 360),
    "dti_ratio": (0, 100),
}

# Allowed values for the application form's categorical fields.
FORM_CHOICES = {
    "education": ("High School", "Bachelor", "Master", "PhD"),
    "marital_status": ("Single", "Married", "Divorced"),
    "has_mortgage": ("Yes", "No"),
    "loan_purpose": ("Home", "Other", "Education", "Business", "Auto"),
    "has_cosigner": ("Yes", "No"),
}
FORM_CATEGORICALS = tuple(FORM_CHOICES)
