"""Customers of several systems that are the same person.

Two customers are linked when they share an email address, or a name together with a birthday.  Links carry over: whoever
is linked through others is the same person too.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.session import stored

_MARKS = {"email": ("customer_email",), "name and birthday": ("customer_name", "customer_birthday")}


def _text(column: str):
    """The value in lower case without outer spaces; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(F.col(column).cast("string"))), F.lit(""))


def shared_marks(customers: DataFrame) -> DataFrame:
    """(customer, mark) of every value by which a customer can be recognized, for marks of two customers or more.

    A mark is the kind of value with the value itself.  Null and empty values recognize nobody.
    """
    marks = F.array(*[F.when(F.concat(*[_text(c) for c in columns]).isNotNull(), F.to_json(F.array(F.lit(kind), *[_text(c) for c in columns])))
                      for kind, columns in _MARKS.items()])
    rows = customers.select(F.struct("source_id", "customer_id").alias("customer"), F.explode(marks).alias("mark")).filter("mark IS NOT NULL").distinct()
    rows = stored(rows, "marks")
    several = rows.groupBy("mark").agg(F.min("customer").alias("a"), F.max("customer").alias("b")).filter("a <> b").select("mark")
    # Storing the few shared marks leaves a join of two tables, in which Spark splits a mark that very many customers have.
    return rows.join(stored(several, "shared-marks"), "mark", "left_semi")


def match_customers(customers: DataFrame) -> DataFrame:
    """Each (source_id, customer_id) with its person: the person's lowest customer, and how many customers they have.

    A customer may have several rows; all of them count.  Every round hands the lowest known customer on to all who
    share a mark, then to the customer that this one points to, so long chains shorten by half or more each time.
    """
    marks = stored(shared_marks(customers), "links")
    people = stored(marks.select("customer", F.col("customer").alias("person")).distinct(), "people")
    while True:
        lowest = stored(marks.join(people, "customer").groupBy("mark").agg(F.min("person").alias("person")), "lowest")
        reached = stored(marks.join(lowest, "mark").groupBy("customer").agg(F.min("person").alias("person")), "reached")
        onward = reached.select(F.col("customer").alias("person"), F.col("person").alias("further"))
        new = stored(reached.join(onward, "person").select("customer", F.col("further").alias("person")), "people")
        moved = new.join(people.withColumnRenamed("person", "before"), "customer").filter("person <> before")
        people, done = new, moved.isEmpty()
        if done:
            break
    everyone = customers.select(F.struct("source_id", "customer_id").alias("customer")).distinct()
    everyone = stored(everyone.join(people, "customer", "left").select("customer", F.coalesce("person", "customer").alias("person")), "everyone")
    sizes = stored(everyone.groupBy("person").agg(F.count(F.lit(1)).alias("person_customers")), "sizes")
    return everyone.join(sizes, "person").select(
        "customer.source_id", "customer.customer_id", F.col("person.source_id").alias("person_source_id"),
        F.col("person.customer_id").alias("person_customer_id"), "person_customers")
