SELECT ColumnName, Canonical, Variants, ClassLines AS LineCount FROM classes
