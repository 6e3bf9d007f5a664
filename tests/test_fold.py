"""Hours of the truncating fold as functions of their entry total, against adding reading by reading."""

import math
import random

from stormline.plans.fold import exit_total, find_steps


def test_steps_equal_the_sequential_fold():
    draw = random.Random(1)
    for _ in range(3000):  # made-up temperatures around zero
        temperatures = [draw.choice([draw.randint(-5, 5), draw.uniform(-6, 6)]) for _ in range(draw.randint(0, 14))]
        low = draw.randint(-20, 10)
        high = low + draw.randint(0, 25)
        add, steps = find_steps([(math.floor(t), t != math.floor(t)) for t in temperatures], low, high)
        for entry in range(low, high + 1):
            total = entry
            for temperature in temperatures:
                total = math.trunc(total + temperature)
            assert exit_total(entry, add, steps) == total
