"""Column expressions. All use Spark built-in functions and behave the same with ANSI mode on or off."""
