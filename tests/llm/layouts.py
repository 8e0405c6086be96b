"""Synthetic HTML page layouts whose tags and class names do not identify the main content."""

from tests.llm import plain


def make_article(seed):
    return [
        f"Story {seed}",
        *(plain.random_text(f"{seed}-{i}", 25) for i in range(2 + seed % 4)),
    ]


def _article_html(seed):
    headline, *paragraphs = make_article(seed)
    return f"<h1>{headline}</h1>", "".join(
        f"<p>{paragraph}</p>" for paragraph in paragraphs
    )


def _comments_html(seed, count, n_words=60, tag="div"):
    template = f"<{tag} class=k7><div class=k8>reader{{}}</div><p>{{}}</p></{tag}>"
    return "".join(
        template.format(f"{seed}{i}", plain.random_text(f"remark{seed}-{i}", n_words))
        for i in range(count)
    )


def _teasers_html(seed, count=4):
    template = "<div class=t1><h3><a href=/x>{}</a></h3><p>{}</p></div>"
    return "".join(
        template.format(*(plain.random_text(f"{seed}-{i}-{n}", n) for n in (5, 30)))
        for i in range(count)
    )


def _wrap_in_page(seed, content):
    menu = "".join(f"<a href=/{i}>Section {i}</a> " for i in range(5))
    return f"<title>Story {seed} | The Site</title><div class=m1>{menu}</div>{content}<div class=f1>Imprint</div>"


def long_thread(seed):
    headline, body = _article_html(seed)
    return _wrap_in_page(
        seed,
        f"<div class=a1>{headline}{body}</div><div class=a2>{_comments_html(seed, 8 + seed % 5)}</div>",
    )


def thread_as_a_list(seed):
    headline, body = _article_html(seed)
    comments = f"<h3>{seed % 4} remarks</h3><ol>{_comments_html(seed, seed % 4, tag='li')}</ol>"
    return _wrap_in_page(
        seed, f"<div class=a1>{headline}{body}</div><div class=a2>{comments}</div>"
    )


def thread_inside_the_article(seed):
    headline, body = _article_html(seed)
    comments = f"<h3>{seed % 4} remarks</h3>{_comments_html(seed, seed % 4)}"
    return _wrap_in_page(
        seed,
        f"<article>{headline}<div class=a1>{body}</div><div class=a2>{comments}</div></article>",
    )


def remarks_behind_the_paragraphs(seed):
    headline, body = _article_html(seed)
    return _wrap_in_page(
        seed, f"<div class=a1>{headline}{body}{_comments_html(seed, seed % 4)}</div>"
    )


def headline_apart(seed):
    headline, body = _article_html(seed)
    comments = _comments_html(seed, 1 + seed % 3)
    return _wrap_in_page(
        seed,
        f"<div class=a0>{headline}</div><div class=a1>{body}</div><div class=a2>{comments}</div>",
    )


def teaser_column(seed):
    headline, body = _article_html(seed)
    return _wrap_in_page(
        seed, f"<table><tr><td>{_teasers_html(seed, 12)}<td>{headline}{body}</table>"
    )


def advert_between_paragraphs(seed):
    headline, body = _article_html(seed)
    advert = (
        f"<div class=x9><a href=/buy>{plain.random_text(f'advert{seed}', 12)}</a></div>"
    )
    return _wrap_in_page(
        seed,
        f"<div class=a1>{headline}{body.replace('</p>', f'</p>{advert}', 1)}</div>",
    )


def site_name_as_main_heading(seed):
    headline, body = _article_html(seed)
    sidebar = f"<div class=s1>{plain.random_text(f'side{seed}', 60)}</div>"
    return _wrap_in_page(
        seed,
        f"<div><h1>The Site</h1></div><div class=a1>{headline.replace('h1', 'h2')}{body}</div>{sidebar}",
    )


def long_varying_column(seed):
    headline, body = _article_html(seed)
    sidebar = plain.random_text(f"side{seed}", 400)
    return _wrap_in_page(
        seed, f"<div class=s1><p>{sidebar}</div><div class=a1>{headline}{body}</div>"
    )


def numbered_grid_columns(seed):
    headline, body = _article_html(seed)
    sidebar = plain.random_text(f"side{seed}", 400)
    return _wrap_in_page(
        seed,
        f"<div class='col-8 post-{seed}'>{headline}{body}</div><div class='col-4 post'>{sidebar}</div>",
    )


def paragraphs_as_containers(seed):
    headline, body = _article_html(seed)
    body = body.replace("<p>", "<div class=b1><p>").replace("</p>", "</p></div>")
    return _wrap_in_page(
        seed,
        f"<div class=a1>{headline}{body}</div><div class=a2>{_comments_html(seed, 3)}</div>",
    )


def unnamed_containers(seed):
    page = long_thread(seed)
    for class_name in ("a1", "a2", "k7", "k8", "m1", "f1"):
        page = page.replace(f" class={class_name}", "")
    return page


LAYOUTS = [
    long_thread,
    thread_as_a_list,
    thread_inside_the_article,
    remarks_behind_the_paragraphs,
    headline_apart,
    teaser_column,
    advert_between_paragraphs,
    site_name_as_main_heading,
    long_varying_column,
    numbered_grid_columns,
    paragraphs_as_containers,
    unnamed_containers,
]
