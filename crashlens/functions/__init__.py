"""Label lists and Column-valued predicates shared by the analyses."""
