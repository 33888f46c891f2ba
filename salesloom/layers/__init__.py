"""The three reporting tiers (detail, summary, report) and the job that publishes them.

All tiers are based on *sales lines*: order lines whose order, customer, customer's region, rep,
product and category all exist. All statuses are included. A line with a null discount has a null
net amount, so it contributes to units and cost but not to revenue. Region always refers to the
customer's region.
"""
