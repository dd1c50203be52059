"""Column expressions for codes, geometry and its text formats. All of them run in the JVM.

Arguments are column names or SQL expressions. Functions named ``*_sql`` return SQL text for use inside larger
expressions; the others return a Column.
"""
