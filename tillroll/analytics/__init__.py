"""Sales analyses on the record table.

Each analysis reads only the columns it needs and uses the rows where those columns are valid.
Unless documented otherwise, duplicate rows and returns are included and strings are compared
exactly.
"""
