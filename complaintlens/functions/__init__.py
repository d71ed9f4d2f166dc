"""Column expressions shared by the operators: text cleaning, ID and date parsing, KPIs."""
